SELECT election_id, area_id, booth_id, booth_name,
       CASE WHEN v.primary_votes IS NULL THEN 'no_rows'
            WHEN v.primary_votes <= 0 THEN 'no_primary'
            ELSE 'no_tcp' END AS status,
       coalesce(v.primary_votes, 0) AS primary_votes
FROM booths LEFT JOIN $booth_votes v USING (election_id, area_id, booth_id)
WHERE NOT coalesce(v.primary_votes > 0 AND v.tcp_votes > 0, false)
