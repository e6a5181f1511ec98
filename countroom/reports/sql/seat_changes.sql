WITH leaders AS $area_leaders
SELECT e.election_id, earlier.party AS from_party, later.party AS to_party, count(*) AS seats,
       list(later.area_id ORDER BY later.area_id) AS area_ids
FROM elections e
JOIN leaders later ON later.election_id = e.election_id
JOIN leaders earlier
  ON earlier.election_id = e.previous_election_id AND earlier.area_id = later.area_id
GROUP BY ALL
