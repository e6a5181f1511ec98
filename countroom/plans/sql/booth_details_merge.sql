SELECT booths.*, pages.* EXCLUDE (election_id, area_id, booth_id, fetched_at)
FROM booths LEFT JOIN $booth_pages pages USING (election_id, area_id, booth_id)
