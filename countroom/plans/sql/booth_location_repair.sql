WITH fetches AS (
    SELECT *, nullif(upper(trim(address, ' ')), '') AS street,
           nullif(upper(trim(suburb, ' ')), '') AS town,
           CASE WHEN latitude = 0 AND longitude = 0 THEN NULL
                WHEN abs(latitude) <= 90 AND abs(longitude) <= 180 THEN false
                WHEN abs(longitude) <= 90 AND abs(latitude) <= 180 THEN true END AS swapped,
           rank() OVER (PARTITION BY election_id, area_id, booth_id
                        ORDER BY fetched_at DESC, detail_id DESC) = 1 AS is_last
    FROM booth_details LEFT JOIN elections USING (election_id)
), chosen AS (
    SELECT own.election_id, own.area_id, own.booth_id, taken.detail_id, taken.swapped,
           if(taken.swapped, taken.longitude, taken.latitude) AS latitude,
           if(taken.swapped, taken.latitude, taken.longitude) AS longitude,
           (own.election_id, own.area_id, own.booth_id)
               = (taken.election_id, taken.area_id, taken.booth_id) AS is_own
    FROM fetches own, fetches taken
    WHERE own.is_last AND taken.swapped IS NOT NULL
      AND (is_own OR own.jurisdiction_id = taken.jurisdiction_id
                     AND own.street = taken.street AND own.town = taken.town)
    QUALIFY row_number() OVER (PARTITION BY own.election_id, own.area_id, own.booth_id
                               ORDER BY is_own DESC, taken.fetched_at DESC, taken.detail_id DESC) = 1
)
SELECT election_id, area_id, booth_id,
       CASE is_own WHEN true THEN 'own' WHEN false THEN 'address' ELSE 'none' END AS source,
       detail_id, latitude, longitude, swapped
FROM booths LEFT JOIN chosen USING (election_id, area_id, booth_id)
