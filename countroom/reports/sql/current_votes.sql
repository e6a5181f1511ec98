-- The last row sent for every result key.
SELECT election_id, area_id, booth_id, candidate_id, vote_type, votes, sync_no,
       coalesce(votes, 0) AS n
FROM vote_updates
QUALIFY row_number() OVER (
    PARTITION BY election_id, area_id, booth_id, candidate_id, vote_type
    ORDER BY sync_no DESC, row_pos DESC
) = 1
