WITH cells AS (
    SELECT election_id, area_id, booth_id, ballot_position,
           max(votes) FILTER (vote_type = 1) AS fp, max(votes) FILTER (vote_type = 2) AS tcp
    FROM booths
    JOIN candidates USING (election_id, area_id)
    LEFT JOIN (SELECT *, candidate_id AS ballot_position FROM $current_votes)
        USING (election_id, area_id, booth_id, ballot_position)
    GROUP BY ALL
), ballots AS (
    SELECT election_id, area_id,
           list((ballot_position, ballot_name, party, fp, tcp) ORDER BY ballot_position) AS listed
    FROM candidates
    LEFT JOIN (
        SELECT election_id, area_id, ballot_position, sum(fp)::BIGINT AS fp, sum(tcp)::BIGINT AS tcp
        FROM cells GROUP BY ALL
    ) USING (election_id, area_id, ballot_position)
    GROUP BY ALL
), places AS (
    SELECT election_id, area_id,
           list((booth_id, booth_name, latitude, longitude, coalesce(fp, []), coalesce(tcp, []))
                ORDER BY booth_id) AS listed
    FROM booths
    LEFT JOIN $booth_pages USING (election_id, area_id, booth_id)
    LEFT JOIN (
        SELECT election_id, area_id, booth_id,
               list(fp ORDER BY ballot_position) AS fp, list(tcp ORDER BY ballot_position) AS tcp
        FROM cells GROUP BY ALL
    ) USING (election_id, area_id, booth_id)
    GROUP BY ALL
)
SELECT election_id, area_id, area_name, enrolment, declared_name,
       coalesce(ballots.listed, []) AS candidates, coalesce(places.listed, []) AS booths
FROM areas
LEFT JOIN ballots USING (election_id, area_id)
LEFT JOIN places USING (election_id, area_id)
