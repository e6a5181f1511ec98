-- DuckDB counts edits in bytes, so each pair is first rewritten with one byte per character.
WITH named AS (
    SELECT election_id, area_id, booth_id, upper(trim(booth_name, ' ')) AS name
    FROM booths
    WHERE trim(booth_name, ' ') <> ''
), pairs AS (
    SELECT a.*, b.area_id AS previous_area_id, b.booth_id AS previous_booth_id, b.name AS other,
           list_distinct(string_split(a.name || b.name, '')) AS alphabet
    FROM named a
    JOIN elections e ON e.election_id = a.election_id
    JOIN named b ON b.election_id = e.previous_election_id
    WHERE abs(length(a.name) - length(b.name)) <= 3
), measured AS (
    SELECT * EXCLUDE (name, other, alphabet), levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(name, '')], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(other, '')], '')
    )::INTEGER AS edit_distance
    FROM pairs
)
SELECT * FROM measured
WHERE edit_distance <= 3
QUALIFY row_number() OVER (
    PARTITION BY election_id, area_id, booth_id
    ORDER BY edit_distance, previous_area_id <> area_id, previous_area_id, previous_booth_id
) = 1
