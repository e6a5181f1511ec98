SELECT election_id, file_name, max(stamp) AS stamp, min(listed_at) AS first_listed
FROM $listing_lines ANTI JOIN held_files USING (election_id, file_name)
WHERE stamp > 0
GROUP BY ALL
