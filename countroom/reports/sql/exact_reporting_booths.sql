-- How many rows, booths and areas had votes loaded on each day, in each year and overall.
SELECT period_label, count(*) AS row_count,
       count(DISTINCT (election_id, area_id, booth_id)) AS booth_count,
       count(DISTINCT (election_id, area_id)) AS area_count
FROM (
    SELECT *, unnest([loaded_at::DATE::VARCHAR, year(loaded_at)::VARCHAR, 'all']) AS period_label
    FROM vote_updates
)
WHERE votes > 0
GROUP BY ALL
