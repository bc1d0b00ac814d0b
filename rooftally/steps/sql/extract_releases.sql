SELECT
    file_id, year_text,
    try_cast(regexp_extract(year_text, '^[0-9]{4}$') AS INTEGER) AS acs_year
FROM extract_files
