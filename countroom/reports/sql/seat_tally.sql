WITH holders AS (
    SELECT election_id, coalesce(declared_name, '') <> '' AS declared,
           if(declared, coalesce(upper(declared_party), ''), party) AS holder,
           count(*) OVER (PARTITION BY election_id) AS house
    FROM areas LEFT JOIN $area_leaders USING (election_id, area_id)
)
SELECT election_id, holder AS party, count(*) FILTER (declared) AS declared_seats,
       count(*) FILTER (NOT declared) AS leading_seats, count(*) AS seats,
       count(*) > max(house) / 2 AS majority
FROM holders
WHERE holder IS NOT NULL
GROUP BY ALL
