SELECT v.election_id, area_id, booth_id, candidate_id, vote_type, v.sync_no, previous_sync_no,
       old_votes, votes AS new_votes,
       (epoch_us(earlier.updated) - epoch_us(later.updated)) / 1e6 AS seconds_older
FROM $vote_steps v
JOIN syncs later ON later.election_id = v.election_id AND later.sync_no = v.sync_no
JOIN syncs earlier ON earlier.election_id = v.election_id AND earlier.sync_no = previous_sync_no
WHERE votes IS DISTINCT FROM old_votes AND later.updated < earlier.updated
