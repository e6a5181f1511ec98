SELECT election_id, area_id, candidate_id, ballot_name, party, primary_votes, tcp_votes,
       if(sum(primary_votes) OVER area > 0, primary_votes / sum(primary_votes) OVER area, NULL)
           AS primary_share,
       (rank() OVER (PARTITION BY election_id, area_id ORDER BY primary_votes DESC))::INTEGER
           AS primary_rank
FROM $candidate_votes
LEFT JOIN (SELECT *, ballot_position AS candidate_id FROM candidates)
    USING (election_id, area_id, candidate_id)
WINDOW area AS (PARTITION BY election_id, area_id)
