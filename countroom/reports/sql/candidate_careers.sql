WITH people AS (
    SELECT jurisdiction_id, upper(trim(surname, ' ')) AS surname,
           upper(trim(givennames, ' ')) AS givennames,
           count(DISTINCT election_id) AS election_count,
           min(polling_day) AS first_day, max(polling_day) AS last_day,
           list(coalesce(upper(party), '')
                ORDER BY polling_day, election_id, area_id, ballot_position) AS parties
    FROM $candidate_details_merge JOIN elections USING (election_id)
    WHERE jurisdiction_id IS NOT NULL AND polling_day IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, len([i FOR i IN range(1, len(parties)) IF parties[i] <> parties[i + 1]]) AS party_changes
FROM people
WHERE surname <> '' AND givennames <> '' AND election_count > 1
