WITH totals AS $candidate_votes,
area_totals AS (SELECT election_id, area_id, sum(primary_votes) AS total FROM totals GROUP BY ALL),
field AS (
    SELECT coalesce(upper(gender), '') AS gender,
           coalesce(lower(sitting) = 'true', false) AS sitting,
           ballot_position = min(ballot_position) OVER (PARTITION BY election_id, area_id)
               AS top_of_ballot,
           ballot_position = leader_id AS leads, coalesce(primary_votes, 0) / total AS share
    FROM (SELECT *, ballot_position AS candidate_id FROM candidates)
    JOIN $area_leaders USING (election_id, area_id)
    JOIN area_totals USING (election_id, area_id)
    LEFT JOIN totals USING (election_id, area_id, candidate_id)
    WHERE total > 0
)
SELECT gender, sitting, top_of_ballot, count(*) AS candidate_count,
       count(*) FILTER (leads) AS leader_count, avg(share) AS mean_share
FROM field
GROUP BY CUBE (gender, sitting, top_of_ballot)
HAVING count(*) > 0
