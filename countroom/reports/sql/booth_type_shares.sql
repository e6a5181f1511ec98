WITH cells AS (
    SELECT election_id, coalesce(upper(booth_type), '') AS booth_type, party,
           sum(n)::BIGINT AS votes
    FROM $party_votes LEFT JOIN booths USING (election_id, area_id, booth_id)
    GROUP BY 1, 2, 3
)
SELECT *,
       if(sum(votes) OVER of_type > 0, votes / sum(votes) OVER of_type, NULL) AS type_share,
       if(sum(votes) OVER of_party > 0, votes / sum(votes) OVER of_party, NULL) AS party_share
FROM cells
WINDOW of_type AS (PARTITION BY election_id, booth_type),
       of_party AS (PARTITION BY election_id, party)
