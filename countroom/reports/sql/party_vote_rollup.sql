WITH units AS (
    SELECT level, if(level = 'all', NULL, v.election_id) AS election_id,
           if(level = 'area', v.area_id, NULL) AS area_id, party, sum(n)::BIGINT AS votes,
           count(DISTINCT (v.election_id, v.area_id, candidate_id)) AS candidate_count
    FROM (SELECT *, unnest(['area', 'election', 'all']) AS level FROM $party_votes) v
    GROUP BY 1, 2, 3, 4
)
SELECT *, if(sum(votes) OVER unit > 0, votes / sum(votes) OVER unit, NULL) AS share
FROM units
WINDOW unit AS (PARTITION BY level, election_id, area_id)
