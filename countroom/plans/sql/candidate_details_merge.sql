SELECT c.election_id, c.area_id, ballot_position, c.ballot_name, party,
       d.detail_id, d.surname, d.givennames
FROM candidates c
LEFT JOIN candidate_details d
  ON d.election_id = c.election_id AND d.area_id = c.area_id
 AND upper(trim(d.ballot_name, ' ')) = nullif(upper(trim(c.ballot_name, ' ')), '')
QUALIFY row_number() OVER (
    PARTITION BY c.election_id, c.area_id, ballot_position
    ORDER BY fetched_at DESC, d.detail_id DESC
) = 1
