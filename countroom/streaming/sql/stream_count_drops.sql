WITH peaks AS (
    SELECT election_id, area_id, booth_id, candidate_id, vote_type, max(votes) AS peak_votes,
           first(sync_no ORDER BY votes DESC NULLS LAST, sync_no) AS peak_sync_no
    FROM vote_updates
    GROUP BY ALL
)
SELECT * EXCLUDE (sync_no, n), peak_votes::BIGINT - n AS shortfall
FROM $current_votes JOIN peaks USING (election_id, area_id, booth_id, candidate_id, vote_type)
WHERE shortfall >= 10
