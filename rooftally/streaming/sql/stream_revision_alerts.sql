SELECT DISTINCT
    correction_id, acs_year, geoid, variable,
    o.estimate AS published, o.moe AS published_moe, c.estimate AS corrected,
    if(c.estimate IS NULL, 'withdrawn', 'beyond_margin') AS reason
FROM corrections AS c JOIN observations AS o USING (acs_year, geoid, variable)
WHERE o.estimate IS NOT NULL
    AND (c.estimate IS NULL OR round(abs(c.estimate - o.estimate), 4) > coalesce(o.moe, 0))
