SELECT election_id, count(sync_no) + 1 AS next_sync,
       coalesce(list_contains(list(sync_no), count(sync_no) + 1), false) AS already_used
FROM elections LEFT JOIN syncs USING (election_id)
GROUP BY election_id
