-- The two highest positive TCP totals of every area, and the leader's party.
WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY election_id, area_id ORDER BY tcp_votes DESC, candidate_id
    ) AS place
    FROM $candidate_votes
    WHERE tcp_votes > 0
)
SELECT a.election_id, a.area_id, a.candidate_id AS leader_id, a.tcp_votes AS leader_votes,
       b.candidate_id AS runner_up_id, b.tcp_votes AS runner_up_votes,
       coalesce(upper(c.party), '') AS party
FROM placed a
LEFT JOIN placed b ON b.election_id = a.election_id AND b.area_id = a.area_id AND b.place = 2
LEFT JOIN candidates c
  ON c.election_id = a.election_id AND c.area_id = a.area_id AND c.ballot_position = a.candidate_id
WHERE a.place = 1
