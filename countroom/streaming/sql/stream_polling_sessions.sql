WITH gaps AS (
    SELECT *, loaded_at - lag(loaded_at) OVER (PARTITION BY election_id ORDER BY loaded_at) AS gap
    FROM syncs
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 MINUTE)
                  OVER (PARTITION BY election_id ORDER BY loaded_at) AS spell
    FROM gaps
)
SELECT election_id, min(loaded_at) AS started_at, max(loaded_at) AS ended_at,
       count(*) AS sync_count, max(updated) AS newest_update
FROM numbered
GROUP BY election_id, spell
