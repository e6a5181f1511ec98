WITH progress AS (
    SELECT election_id, area_id,
           sum(if(tcp > 0, greatest(fp, tcp), 0) + if(fp > 0, spoiled, 0))::BIGINT AS settled,
           count(*) FILTER (tcp <= 0 OR formal > greatest(fp, tcp)) AS outstanding_booths
    FROM (
        SELECT election_id, area_id, formal, coalesce(primary_votes, 0) AS fp,
               coalesce(tcp_votes, 0) AS tcp, greatest(informal, 0) AS spoiled
        FROM booths
        FULL JOIN $booth_votes USING (election_id, area_id, booth_id)
        LEFT JOIN $booth_pages USING (election_id, area_id, booth_id)
    )
    GROUP BY ALL
)
SELECT election_id, area_id, leader_id, runner_up_id,
       leader_votes - coalesce(runner_up_votes, 0) AS lead_votes,
       enrolment - settled AS uncounted_voters,
       0.5 + lead_votes / uncounted_voters / 2 AS needed_share,
       outstanding_booths, coalesce(declared_name, '') <> '' AS is_declared
FROM $area_leaders
JOIN areas USING (election_id, area_id)
JOIN progress USING (election_id, area_id)
WHERE outstanding_booths > 0 AND uncounted_voters > 0 AND lead_votes <= uncounted_voters
