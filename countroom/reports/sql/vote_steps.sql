-- Every result key's value in each sync that holds it, beside its value in the one before.
SELECT election_id, area_id, booth_id, candidate_id, vote_type, sync_no, votes,
       lag(votes) OVER history AS old_votes,
       lag(sync_no) OVER history AS previous_sync_no,
       lead(sync_no) OVER history AS next_sync_no
FROM (
    SELECT * FROM vote_updates
    QUALIFY row_number() OVER (
        PARTITION BY election_id, area_id, booth_id, candidate_id, vote_type, sync_no
        ORDER BY row_pos DESC
    ) = 1
)
WINDOW history AS (
    PARTITION BY election_id, area_id, booth_id, candidate_id, vote_type ORDER BY sync_no
)
