WITH booth_states AS (
    SELECT election_id, area_id, booth_id, sync_no,
           sum(if(vote_type = 1, n, 0)) AS fp, sum(if(vote_type = 2, n, 0)) AS tcp
    FROM $votes_after_each_sync
    GROUP BY ALL
)
SELECT election_id, area_id, sync_no, sum(fp)::BIGINT AS primary_votes,
       sum(tcp)::BIGINT AS tcp_votes, count(*) FILTER (fp > 0) AS booths_reporting,
       if(max(enrolment) > 0, 100 * sum(fp) / max(enrolment), NULL) AS percent_counted
FROM booth_states LEFT JOIN areas USING (election_id, area_id)
GROUP BY ALL
