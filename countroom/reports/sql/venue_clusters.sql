-- A thousandth of a degree of latitude is over 100 metres, so the band misses no link.
WITH RECURSIVE located AS MATERIALIZED $located_booths,
links AS MATERIALIZED (
    SELECT a.detail_id AS here, b.detail_id AS there
    FROM located a JOIN located b ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001
    WHERE 2 * 6371000 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2)
              + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) <= 50
), reach AS (
    SELECT here, there FROM links
    UNION
    SELECT reach.here, links.there FROM reach JOIN links ON links.here = reach.there
)
SELECT election_id, area_id, booth_id, venue_id,
       count(*) OVER (PARTITION BY venue_id) AS venue_booths,
       count(DISTINCT election_id) OVER (PARTITION BY venue_id) AS venue_elections
FROM located
JOIN (SELECT here AS detail_id, min(there) AS venue_id FROM reach GROUP BY ALL) USING (detail_id)
