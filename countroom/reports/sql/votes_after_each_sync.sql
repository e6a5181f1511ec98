-- The whole results table as it stood after every sync.
SELECT s.election_id, s.sync_no, area_id, booth_id, candidate_id, vote_type, coalesce(votes, 0) AS n
FROM (SELECT DISTINCT election_id, sync_no FROM vote_updates) s
JOIN $vote_steps v
  ON v.election_id = s.election_id AND v.sync_no <= s.sync_no
 AND coalesce(s.sync_no < v.next_sync_no, true)
