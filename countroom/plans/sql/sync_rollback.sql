WITH withdrawn AS (
    SELECT election_id, sync_no FROM $sync_health WHERE status = 'stale'
    UNION
    SELECT election_id, sync_no FROM $stream_sync_reconciliation
    WHERE status IN ('unlogged', 'incomplete')
), remaining AS (
    SELECT election_id, area_id, booth_id, candidate_id, vote_type,
           last(votes ORDER BY sync_no, row_pos) AS votes,
           first(loaded_at ORDER BY sync_no, row_pos) AS last_update, max(sync_no) AS sync_no
    FROM vote_updates ANTI JOIN withdrawn USING (election_id, sync_no)
    GROUP BY ALL
)
SELECT election_id, area_id, booth_id, candidate_id, vote_type, held.votes AS old_votes,
       remaining.votes, last_update, remaining.sync_no,
       CASE WHEN remaining.sync_no IS NULL THEN 'removed'
            WHEN remaining.votes IS DISTINCT FROM held.votes THEN 'restored'
            ELSE 'unchanged' END AS outcome
FROM $current_votes held
LEFT JOIN remaining USING (election_id, area_id, booth_id, candidate_id, vote_type)
