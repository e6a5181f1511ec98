SELECT election_id, area_id, booth_id, ticket,
       (row_number() OVER (PARTITION BY election_id, area_id ORDER BY ticket))::INTEGER
           AS draw_order,
       n / ceil(n / 10) AS weight
FROM (
    SELECT *, sha256(concat_ws(':', 'recount', election_id, area_id, booth_id)) AS ticket,
           count(*) OVER (PARTITION BY election_id, area_id) AS n
    FROM booths
)
QUALIFY draw_order <= ceil(n / 10)
