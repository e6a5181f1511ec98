SELECT election_id, sync_no,
       CASE WHEN updated IS NULL THEN 'unknown'
            WHEN count(updated) OVER earlier = 0 THEN 'first'
            WHEN updated > max(updated) OVER earlier THEN 'fresh'
            WHEN updated = max(updated) OVER earlier THEN 'repeat'
            ELSE 'stale' END AS status,
       (epoch_us(loaded_at) - epoch_us(updated)) / 1e6 AS delay_seconds,
       (epoch_us(loaded_at) - epoch_us(lag(loaded_at) OVER log)) / 1e6 AS gap_seconds,
       sync_no - lag(sync_no) OVER log - 1 AS missing_before
FROM syncs
WINDOW log AS (PARTITION BY election_id ORDER BY sync_no),
       earlier AS (
           PARTITION BY election_id ORDER BY sync_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       )
