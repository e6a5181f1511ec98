SELECT v.*, primary_votes - formal AS formal_gap,
       flatten([
           if(tcp_votes > primary_votes, ['tcp_over_primary'], []),
           if(tcp_candidates NOT IN (0, 2), ['not_a_pair'], []),
           if(primary_votes <> formal, ['formal_differs'], []),
           if(formal::BIGINT + informal <> total, ['bad_total'], [])
       ]) AS problems
FROM $booth_votes v LEFT JOIN $booth_pages USING (election_id, area_id, booth_id)
