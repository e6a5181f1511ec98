SELECT f.*, if(size_bytes IS NULL, 'missing', 'short') AS status
FROM (
    SELECT election_id, file_name, min(listed_at) AS first_listed, max(listed_at) AS last_listed,
           max(listed_bytes) AS listed_bytes
    FROM $listing_lines
    WHERE stamp > 0
    GROUP BY ALL
) f
LEFT JOIN held_files USING (election_id, file_name)
WHERE size_bytes IS NULL OR size_bytes < listed_bytes
