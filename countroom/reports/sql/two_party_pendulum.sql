WITH contests AS (
    SELECT election_id, area_id, sum(tcp_votes) AS total,
           sum(tcp_votes) FILTER (upper(party) = 'ALP') AS alp
    FROM $candidate_votes
    LEFT JOIN (SELECT *, ballot_position AS candidate_id FROM candidates)
        USING (election_id, area_id, candidate_id)
    WHERE tcp_votes > 0
    GROUP BY ALL
    HAVING list_sort(list(coalesce(upper(party), ''))) = ['ALP', 'LNP']
)
SELECT election_id, swing,
       count(*) FILTER (100 * alp > (50 - swing) * total) AS alp_seats,
       count(*) FILTER (100 * alp < (50 - swing) * total) AS lnp_seats
FROM (SELECT *, unnest(range(-10, 11))::INTEGER AS swing FROM contests)
GROUP BY ALL
