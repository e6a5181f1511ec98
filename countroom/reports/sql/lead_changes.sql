WITH totals AS (
    SELECT election_id, area_id, sync_no, candidate_id, sum(n)::BIGINT AS total
    FROM $votes_after_each_sync
    WHERE vote_type = 2
    GROUP BY ALL
), leads AS (
    SELECT election_id, area_id, sync_no,
           first(candidate_id ORDER BY total DESC, candidate_id) AS leader_id,
           list(total ORDER BY total DESC) AS ranked
    FROM totals
    WHERE total > 0
    GROUP BY ALL
)
SELECT election_id, area_id, sync_no,
       lag(leader_id) OVER (PARTITION BY election_id, area_id ORDER BY sync_no) AS old_leader_id,
       leader_id AS new_leader_id, ranked[1] - coalesce(ranked[2], 0) AS lead_votes
FROM leads
QUALIFY old_leader_id <> new_leader_id
