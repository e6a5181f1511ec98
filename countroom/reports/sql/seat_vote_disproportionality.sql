WITH leaders AS $area_leaders,
parties AS (
    SELECT election_id, party, sum(n) AS votes, sum(seat) AS won
    FROM (
        SELECT election_id, party, n, 0 AS seat
        FROM $party_votes SEMI JOIN leaders USING (election_id, area_id)
        UNION ALL
        SELECT election_id, party, 0, 1 FROM leaders
    )
    GROUP BY ALL
), shares AS (
    SELECT election_id, won, votes / sum(votes) OVER house AS v, won / sum(won) OVER house AS s
    FROM parties
    WINDOW house AS (PARTITION BY election_id)
    QUALIFY sum(votes) OVER house > 0
)
SELECT election_id, sum(won)::BIGINT AS seats,
       sqrt(sum(pow(100 * v - 100 * s, 2)) / 2) AS gallagher_index,
       1 / sum(v * v) AS parties_by_votes, 1 / sum(s * s) AS parties_by_seats
FROM shares
GROUP BY ALL
