-- Primary votes per party group at each place; nameless booths have a null place name.
SELECT election_id, area_id, nullif(upper(trim(booth_name, ' ')), '') AS place_name, party_group,
       sum(votes) AS votes, sum(fp_votes) AS total
FROM $booth_summary
UNPIVOT (votes FOR party_group IN (
    fp_alp AS 'ALP', fp_lnp AS 'LNP', fp_grn AS 'GRN', fp_onp AS 'ONP', fp_oth AS 'OTH'
))
WHERE fp_votes > 0
GROUP BY ALL
