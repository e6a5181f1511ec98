WITH sent AS (
    SELECT election_id, sync_no,
           count(DISTINCT row_pos) FILTER (vote_type = 1) AS fp,
           count(DISTINCT row_pos) FILTER (vote_type = 2) AS tcp
    FROM vote_updates
    GROUP BY ALL
)
SELECT election_id, sync_no, updated, coalesce(fp, 0) AS primary_rows, coalesce(tcp, 0) AS tcp_rows,
       CASE WHEN loaded_at IS NULL THEN 'unlogged'
            WHEN primary_rows = 0 AND tcp_rows = 0 THEN 'no_votes'
            WHEN primary_rows <> tcp_rows THEN 'incomplete'
            ELSE 'complete' END AS status
FROM sent FULL JOIN syncs USING (election_id, sync_no)
