-- The last fetch of every booth's page.
SELECT * FROM booth_details
QUALIFY row_number() OVER (
    PARTITION BY election_id, area_id, booth_id ORDER BY fetched_at DESC, detail_id DESC
) = 1
