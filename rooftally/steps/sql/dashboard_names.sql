WITH source AS (SELECT row_number() OVER () AS fetch_no, * FROM observations)
SELECT acs_year, geoid, variable, estimate, short_name AS geography FROM (${shown_observations})
