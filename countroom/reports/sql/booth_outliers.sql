WITH shares AS (
    SELECT election_id, area_id, booth_id, candidate_id, n / primary_votes AS share,
           median(n / primary_votes) OVER candidate AS median_share
    FROM $current_votes JOIN $booth_votes USING (election_id, area_id, booth_id)
    WHERE vote_type = 1 AND primary_votes >= 100
    WINDOW candidate AS (PARTITION BY election_id, area_id, candidate_id)
    QUALIFY count(*) OVER candidate >= 5
), spread AS (
    SELECT *, median(abs(share - median_share))
                  OVER (PARTITION BY election_id, area_id, candidate_id) AS deviation
    FROM shares
)
SELECT * EXCLUDE (deviation), 0.6745 * (share - median_share) / deviation AS score
FROM spread
WHERE deviation >= 0.000001 AND abs(score) > 3.5
