SELECT
    acs_year, geoid, variable, estimate,
    list_intersect(${income_brackets}, [segment_5])[1] AS bracket,
    list_position(${income_brackets}, segment_5) AS bracket_rank
FROM (${label_segments})
