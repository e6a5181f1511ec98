SELECT v.election_id, v.area_id, v.booth_id, candidate_id, vote_type, votes,
       a.area_id IS NULL AS area_missing, b.booth_id IS NULL AS booth_missing,
       c.ballot_position IS NULL AS candidate_missing, vote_type NOT IN (1, 2) AS type_unknown
FROM $current_votes v
LEFT JOIN areas a ON a.election_id = v.election_id AND a.area_id = v.area_id
LEFT JOIN booths b
  ON b.election_id = v.election_id AND b.area_id = v.area_id AND b.booth_id = v.booth_id
LEFT JOIN candidates c
  ON c.election_id = v.election_id AND c.area_id = v.area_id AND c.ballot_position = candidate_id
WHERE area_missing OR booth_missing OR candidate_missing OR type_unknown
