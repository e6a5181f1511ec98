-- The booths with a usable position, also in radians.
SELECT election_id, area_id, booth_id, detail_id, latitude, longitude,
       radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lon
FROM $booth_pages
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
