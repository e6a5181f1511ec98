SELECT election_id, time_bucket(INTERVAL 15 MINUTE, loaded_at) AS window_start,
       count(*) AS row_count, count(DISTINCT sync_no) AS sync_count,
       count(*) FILTER (votes > 0) AS positive_rows, count(*) FILTER (votes IS NULL) AS null_rows
FROM (SELECT DISTINCT * FROM vote_updates)
GROUP BY ALL
