-- Each booth's current totals over all candidates.
SELECT election_id, area_id, booth_id,
       sum(if(vote_type = 1, n, 0))::BIGINT AS primary_votes,
       sum(if(vote_type = 2, n, 0))::BIGINT AS tcp_votes,
       count(votes) FILTER (vote_type = 2) AS tcp_candidates
FROM $current_votes
GROUP BY ALL
