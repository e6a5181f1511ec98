WITH declared AS (
    SELECT a.election_id, a.area_id, count(ballot_position) AS matches,
           if(count(ballot_position) = 1, min(ballot_position), NULL) AS declared_id
    FROM areas a
    LEFT JOIN candidates c
      ON c.election_id = a.election_id AND c.area_id = a.area_id
     AND upper(trim(ballot_name, ' ')) = upper(trim(declared_name, ' '))
    WHERE trim(declared_name, ' ') <> ''
    GROUP BY ALL
)
SELECT election_id, area_id, declared_id, leader_id,
       CASE WHEN matches = 0 THEN 'unknown_name'
            WHEN matches > 1 THEN 'ambiguous_name'
            WHEN leader_id IS NULL THEN 'no_count'
            WHEN leader_id = declared_id THEN 'agrees'
            ELSE 'differs' END AS verdict
FROM declared LEFT JOIN $area_leaders USING (election_id, area_id)
