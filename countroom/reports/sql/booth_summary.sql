SELECT election_id, area_id, area_name, booth_id, booth_name,
       sum(if(code = 'ALP', fp, 0))::BIGINT AS fp_alp,
       sum(if(code = 'LNP', fp, 0))::BIGINT AS fp_lnp,
       sum(if(code = 'GRN', fp, 0))::BIGINT AS fp_grn,
       sum(if(code = 'ONP', fp, 0))::BIGINT AS fp_onp,
       sum(if(code IN ('ALP', 'LNP', 'GRN', 'ONP'), 0, fp))::BIGINT AS fp_oth,
       sum(fp)::BIGINT AS fp_votes,
       sum(if(code = 'ALP', tcp, 0))::BIGINT AS tcp_alp,
       sum(if(code = 'LNP', tcp, 0))::BIGINT AS tcp_lnp,
       sum(tcp)::BIGINT AS tcp_votes
FROM (
    SELECT *, upper(party) AS code,
           if(type = 'primary', coalesce(votes, 0), 0) AS fp,
           if(type = 'tcp', coalesce(votes, 0), 0) AS tcp
    FROM $results_detail
)
GROUP BY ALL
