SELECT * FROM $booth_summary
