WITH totals AS (
    SELECT election_id, area_id, enrolment, count(booth_id) AS booth_count,
           coalesce(sum(formal), 0)::BIGINT AS formal,
           coalesce(sum(informal), 0)::BIGINT AS informal
    FROM areas
    LEFT JOIN (SELECT * FROM $booth_pages WHERE formal IS NOT NULL AND informal IS NOT NULL)
        USING (election_id, area_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (enrolment),
       if(enrolment > 0, (formal + informal) / enrolment, NULL) AS turnout,
       if(formal + informal > 0, informal / (formal + informal), NULL) AS informal_rate
FROM totals
