WITH runs AS (
    SELECT *, max(if(previous_sync_no IS NULL OR votes IS DISTINCT FROM old_votes, sync_no, NULL))
        OVER (PARTITION BY election_id, area_id, booth_id, candidate_id, vote_type ORDER BY sync_no)
        AS from_sync
    FROM $vote_steps
)
SELECT election_id, area_id, booth_id, candidate_id, vote_type, from_sync,
       last(next_sync_no ORDER BY sync_no) AS until_sync, votes, count(*) AS times_sent
FROM runs
GROUP BY ALL
