SELECT election_id, area_id, booth_id, candidate_id, vote_type,
       last(votes ORDER BY sync_no, row_pos) AS votes,
       first(loaded_at ORDER BY sync_no, row_pos) AS last_update
FROM vote_updates
GROUP BY ALL
