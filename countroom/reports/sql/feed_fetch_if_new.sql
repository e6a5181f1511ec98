SELECT election_id, listed_at, file_name, stamp
FROM $latest_feed
JOIN (SELECT election_id, max(listed_at) AS listed_at FROM feed_listings GROUP BY ALL)
    USING (election_id, listed_at)
ANTI JOIN held_files USING (election_id, file_name)
