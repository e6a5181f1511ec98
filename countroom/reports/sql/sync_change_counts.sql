WITH kinds AS (
    SELECT election_id, sync_no,
           CASE WHEN previous_sync_no IS NULL THEN 'inserted'
                WHEN votes IS NOT DISTINCT FROM old_votes THEN 'unchanged'
                WHEN old_votes IS NULL THEN 'filled'
                WHEN votes IS NULL THEN 'withdrawn'
                WHEN votes > old_votes THEN 'raised'
                ELSE 'lowered' END AS kind
    FROM $vote_steps
)
SELECT election_id, sync_no, count(*) AS sent_keys,
       count(*) FILTER (kind = 'inserted') AS inserted,
       count(*) FILTER (kind = 'raised') AS raised,
       count(*) FILTER (kind = 'lowered') AS lowered,
       count(*) FILTER (kind = 'filled') AS filled,
       count(*) FILTER (kind = 'withdrawn') AS withdrawn,
       count(*) FILTER (kind = 'unchanged') AS unchanged
FROM kinds
GROUP BY ALL
