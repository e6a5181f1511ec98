-- The name, stamp and size on every line of the directory listings.
SELECT election_id, listed_at, listing_pos,
       'aec' || string_split(list_line, 'aec')[-1] AS file_name,
       if(length(digits) BETWEEN 1 AND 18, try_cast(digits AS BIGINT), 0) AS stamp,
       if(regexp_full_match(size, '[0-9]{1,18}'), try_cast(size AS BIGINT), NULL) AS listed_bytes
FROM (
    SELECT *, regexp_extract(string_split(list_line, '-')[-1], '^[0-9]*') AS digits,
           regexp_extract_all(list_line, '[^ ]+')[5] AS size
    FROM feed_listings
)
