WITH responses AS (SELECT * FROM survey_responses)
SELECT * EXCLUDE (fetched_at, array_no) FROM (${answered_values})
QUALIFY 1 = row_number() OVER (
    PARTITION BY acs_year, geoid, variable ORDER BY fetched_at DESC, response_id DESC, array_no DESC
)
