SELECT election_id, area_id, area_name, count(*) AS booth_count, max(detail_rows) AS detail_rows,
       sum(COLUMNS('^(fp|tcp)_.*'))::BIGINT
FROM $booth_summary
JOIN (SELECT election_id, area_id, count(*) AS detail_rows FROM $results_detail GROUP BY ALL)
    USING (election_id, area_id)
GROUP BY ALL
