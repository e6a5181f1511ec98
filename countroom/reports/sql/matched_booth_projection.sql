WITH counted AS (
    SELECT election_id, area_id, party_group, sum(votes) / sum(total) AS share
    FROM $place_votes
    GROUP BY ALL
), swings AS (
    SELECT election_id, previous_election_id, area_id, party_group, count(*) AS matched_places,
           sum(votes) / sum(total) - sum(previous_votes) / sum(previous_total) AS swing
    FROM $matched_places
    GROUP BY ALL
)
SELECT s.election_id, s.area_id, s.party_group, matched_places, later.share AS counted_share,
       earlier.share + swing AS projected_share
FROM swings s
JOIN counted later USING (election_id, area_id, party_group)
JOIN counted earlier
  ON earlier.election_id = previous_election_id AND earlier.area_id = s.area_id
 AND earlier.party_group = s.party_group
