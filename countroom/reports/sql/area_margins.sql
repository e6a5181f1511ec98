SELECT * EXCLUDE (party),
       leader_votes - runner_up_votes AS margin_votes,
       leader_votes / (leader_votes + runner_up_votes) AS leader_share,
       (row_number() OVER (
           PARTITION BY election_id ORDER BY leader_votes - runner_up_votes, area_id
       ))::INTEGER AS closeness_rank
FROM $area_leaders
WHERE runner_up_id IS NOT NULL
