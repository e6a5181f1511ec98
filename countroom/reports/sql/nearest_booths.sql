WITH located AS $located_booths,
pairs AS (
    SELECT election_id, a.area_id, a.booth_id,
           b.area_id AS neighbour_area_id, b.booth_id AS neighbour_booth_id,
           2 * 6371000 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2)
               + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS metres
    FROM located a JOIN located b USING (election_id)
    WHERE (a.area_id, a.booth_id) <> (b.area_id, b.booth_id)
)
SELECT election_id, area_id, booth_id,
       (row_number() OVER (
           PARTITION BY election_id, area_id, booth_id
           ORDER BY metres, neighbour_area_id, neighbour_booth_id
       ))::INTEGER AS neighbour_rank,
       neighbour_area_id, neighbour_booth_id, metres
FROM pairs
WHERE metres <= 10000
QUALIFY neighbour_rank <= 3
