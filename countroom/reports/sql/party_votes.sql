-- The current primary counts with their party code in upper case.
SELECT v.*, coalesce(upper(c.party), '') AS party
FROM $current_votes v
LEFT JOIN (SELECT *, ballot_position AS candidate_id FROM candidates) c
    USING (election_id, area_id, candidate_id)
WHERE vote_type = 1
