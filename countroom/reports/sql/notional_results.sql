WITH located AS $located_booths,
pairs AS (
    SELECT e.election_id, a.area_id, a.booth_id, b.area_id AS new_area_id,
           2 * 6371000 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2)
               + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS metres
    FROM elections e
    JOIN located a ON a.election_id = e.previous_election_id
    JOIN located b ON b.election_id = e.election_id
), moves AS (
    SELECT election_id, area_id, booth_id,
           first(new_area_id ORDER BY metres, new_area_id) AS new_area_id
    FROM pairs
    WHERE metres <= 5000
    GROUP BY ALL
)
SELECT e.election_id, coalesce(new_area_id, s.area_id) AS area_id, count(*) AS booth_count,
       count(*) FILTER (new_area_id <> s.area_id) AS moved_in, sum(COLUMNS('^fp_.*'))::BIGINT
FROM elections e
JOIN $booth_summary s ON s.election_id = e.previous_election_id
LEFT JOIN moves m
  ON m.election_id = e.election_id AND m.area_id = s.area_id AND m.booth_id = s.booth_id
GROUP BY 1, 2
