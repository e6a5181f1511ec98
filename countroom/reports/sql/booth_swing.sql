SELECT election_id, area_id, place_name, party_group, votes / total AS share,
       previous_votes / previous_total AS previous_share,
       100 * share - 100 * previous_share AS swing
FROM $matched_places
