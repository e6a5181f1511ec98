WITH digits AS (
    SELECT election_id, count(*) AS n, list(votes % 10) AS seen
    FROM $current_votes
    WHERE vote_type = 1 AND votes >= 100
    GROUP BY ALL
), counted AS (
    SELECT election_id, n,
           [len([1 FOR one IN seen IF one = digit]) FOR digit IN range(10)] AS digit_counts
    FROM digits
)
SELECT *, list_sum([pow(times - n / 10, 2) / (n / 10) FOR times IN digit_counts]) AS chi_square
FROM counted
