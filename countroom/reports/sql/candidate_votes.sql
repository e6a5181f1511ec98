-- Each candidate's current totals over the booths of their area.
SELECT election_id, area_id, candidate_id,
       sum(if(vote_type = 1, n, 0))::BIGINT AS primary_votes,
       sum(if(vote_type = 2, n, 0))::BIGINT AS tcp_votes
FROM $current_votes
GROUP BY ALL
