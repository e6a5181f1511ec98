SELECT * FROM $feed_manifest
WHERE stamp > 0
QUALIFY row_number() OVER (PARTITION BY election_id, listed_at ORDER BY stamp DESC, listing_pos) = 1
