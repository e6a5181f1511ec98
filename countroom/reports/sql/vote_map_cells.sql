WITH cells AS (
    SELECT election_id, floor(10 * latitude)::INTEGER AS lat_cell,
           floor(10 * longitude)::INTEGER AS lon_cell, count(*) AS booth_count,
           sum(COLUMNS('^(fp_.*|tcp_alp|tcp_lnp)'))::BIGINT
    FROM $booth_summary JOIN $located_booths USING (election_id, area_id, booth_id)
    GROUP BY ALL
)
SELECT *, if(tcp_alp + tcp_lnp > 0, tcp_alp / (tcp_alp + tcp_lnp), NULL) AS alp_tcp_share FROM cells
