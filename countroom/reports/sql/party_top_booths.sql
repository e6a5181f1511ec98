WITH shares AS (
    SELECT election_id, party, area_id, booth_id, sum(n)::BIGINT AS votes,
           sum(n) / max(primary_votes) AS share
    FROM $party_votes JOIN $booth_votes USING (election_id, area_id, booth_id)
    WHERE primary_votes >= 100 AND party <> ''
    GROUP BY ALL
)
SELECT election_id, party,
       (row_number() OVER (
           PARTITION BY election_id, party ORDER BY share DESC, votes DESC, area_id, booth_id
       ))::INTEGER AS booth_rank,
       area_id, booth_id, votes, share
FROM shares
WHERE votes > 0
QUALIFY booth_rank <= 10
