SELECT a.*, leader_id, leader_votes - coalesce(runner_up_votes, 0) AS lead_votes
FROM (
    SELECT election_id, area_id, max(sync_no) AS last_sync_no,
           sum(if(vote_type = 1, n, 0))::BIGINT AS primary_votes
    FROM $current_votes
    GROUP BY ALL
) a
LEFT JOIN $area_leaders USING (election_id, area_id)
