WITH firsts AS (
    SELECT election_id, area_id, booth_id,
           min(loaded_at) FILTER (vote_type = 1 AND votes > 0) AS primary_at,
           min(loaded_at) FILTER (vote_type = 2 AND votes > 0) AS tcp_at
    FROM vote_updates
    GROUP BY ALL
)
SELECT *, (epoch_us(tcp_at) - epoch_us(primary_at)) / 1e6 AS tcp_lag_seconds,
       if(primary_at IS NULL, NULL,
          rank() OVER (PARTITION BY election_id ORDER BY primary_at NULLS LAST)) AS report_order
FROM firsts
