WITH RECURSIVE leaders AS MATERIALIZED $area_leaders,
walks AS (
    SELECT election_id, area_id, party, [election_id] AS visited FROM leaders
    UNION ALL
    SELECT w.election_id, w.area_id, w.party, list_append(visited, l.election_id)
    FROM walks w
    JOIN elections e ON e.election_id = visited[-1]
    JOIN leaders l
      ON l.election_id = e.previous_election_id AND l.area_id = w.area_id AND l.party = w.party
    WHERE NOT list_contains(visited, l.election_id)
)
SELECT election_id, area_id, party, max(len(visited))::INTEGER AS streak,
       arg_max(visited[-1], len(visited)) AS since_election_id
FROM walks
GROUP BY ALL
