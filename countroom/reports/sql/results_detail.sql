SELECT election_id, area_id, area_name, booth_id, booth_name, ballot_position, ballot_name, party,
       vote_type, if(vote_type = 1, 'primary', 'tcp') AS type, votes
FROM (SELECT *, candidate_id AS ballot_position FROM $current_votes)
JOIN areas USING (election_id, area_id)
JOIN booths USING (election_id, area_id, booth_id)
JOIN candidates USING (election_id, area_id, ballot_position)
WHERE vote_type IN (1, 2)
