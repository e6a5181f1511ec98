WITH night AS (
    SELECT election_id, area_id, candidate_id, sum(votes) AS votes
    FROM $results_as_of
    WHERE vote_type = 2
    GROUP BY ALL
), shares AS (
    SELECT election_id, area_id, leader_id,
           max(leader_votes) / sum(greatest(tcp_votes, 0)) AS share
    FROM $area_leaders JOIN $candidate_votes USING (election_id, area_id)
    GROUP BY ALL
), compared AS (
    SELECT election_id, area_id, leader_id,
           first(candidate_id ORDER BY votes DESC, candidate_id) AS night_leader_id,
           sum(if(candidate_id = leader_id, votes, 0)) / sum(votes) AS night_share, share
    FROM shares JOIN night USING (election_id, area_id)
    WHERE votes > 0
    GROUP BY ALL
)
SELECT *, 100 * (share - night_share) AS shift FROM compared
