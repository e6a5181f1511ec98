-- The primary totals of all known booths that have reported, in order, per booth type.
SELECT coalesce(upper(booth_type), '') AS booth_type,
       list(primary_votes ORDER BY primary_votes) AS sizes
FROM $booth_votes JOIN booths USING (election_id, area_id, booth_id)
WHERE primary_votes > 0
GROUP BY 1
