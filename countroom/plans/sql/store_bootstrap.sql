WITH wanted AS (
    SELECT election_id, unnest([1, 2]) AS vote_type, unnest(['primary', 'tcp']) AS type,
           unnest(['primary votes for polling place', 'two candidate preferred for polling place'])
               AS description
    FROM elections
)
SELECT wanted.*, coalesce(r.n, 0) AS result_rows, coalesce(s.n, 0) AS sync_rows
FROM wanted
LEFT JOIN (SELECT election_id, vote_type, count(*) AS n FROM $current_votes GROUP BY ALL) r
    USING (election_id, vote_type)
LEFT JOIN (SELECT election_id, count(*) AS n FROM syncs GROUP BY ALL) s USING (election_id)
