WITH counts AS $current_votes,
usable AS (
    SELECT election_id, area_id, booth_id, leader_id, runner_up_id
    FROM counts JOIN $area_leaders USING (election_id, area_id)
    WHERE vote_type = 2 AND n > 0 AND runner_up_id IS NOT NULL
    GROUP BY election_id, area_id, booth_id, leader_id, runner_up_id
    HAVING list(candidate_id ORDER BY candidate_id) = list_sort([leader_id, runner_up_id])
), totals AS (
    SELECT election_id, area_id, candidate_id, candidate_id IN (leader_id, runner_up_id) AS in_pair,
           sum(if(vote_type = 1, n, 0))::BIGINT AS primary_votes,
           sum(if(vote_type = 2, n, 0))::BIGINT AS tcp_votes
    FROM counts JOIN usable USING (election_id, area_id, booth_id)
    GROUP BY ALL
), rest AS (
    SELECT election_id, area_id, sum(if(in_pair, 0, primary_votes)) AS votes
    FROM totals
    GROUP BY ALL
)
SELECT a.* EXCLUDE (in_pair), a.tcp_votes - a.primary_votes AS gained,
       if(rest.votes > 0, gained / rest.votes, NULL) AS flow_share,
       a.primary_votes < b.primary_votes AND a.tcp_votes > b.tcp_votes AS from_behind
FROM totals a JOIN totals b USING (election_id, area_id) JOIN rest USING (election_id, area_id)
WHERE a.in_pair AND b.in_pair AND a.candidate_id <> b.candidate_id
