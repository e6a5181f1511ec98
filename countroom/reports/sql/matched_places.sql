-- Each place's votes beside those of the same place in the previous election.
WITH places AS $place_votes
SELECT a.*, b.election_id AS previous_election_id,
       b.votes AS previous_votes, b.total AS previous_total
FROM places a
JOIN elections e ON e.election_id = a.election_id
JOIN places b
  ON b.election_id = e.previous_election_id AND b.area_id = a.area_id
 AND b.place_name = a.place_name AND b.party_group = a.party_group
