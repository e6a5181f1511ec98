SELECT election_id, listed_at, listing_pos, file_name, stamp FROM $listing_lines
