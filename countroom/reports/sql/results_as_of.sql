SELECT election_id, area_id, booth_id, candidate_id, vote_type, votes, sync_no
FROM vote_updates JOIN elections USING (election_id)
WHERE loaded_at <= polling_day + TIME '21:00:00'
QUALIFY row_number() OVER (
    PARTITION BY election_id, area_id, booth_id, candidate_id, vote_type
    ORDER BY sync_no DESC, row_pos DESC
) = 1
