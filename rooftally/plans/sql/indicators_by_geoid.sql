WITH safe_labels AS (SELECT geoid, geo_name, safe_label FROM (${geography_labels})),
source AS (
    SELECT struct_pack(geoid, safe_label) AS scope, *
    FROM observations JOIN safe_labels USING (geoid, geo_name)
)
SELECT DISTINCT
    indicator, scope.geoid, scope.safe_label AS geography, period, dim_1, dim_2,
    measure_1, measure_2
FROM (${derived_rows})
