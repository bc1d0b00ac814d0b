SELECT
    make_timestamp(epoch_us(issued_at))::DATE AS day, state_fips, table_id,
    count(*) AS corrections,
    count(DISTINCT geoid) AS geographies,
    count(*) - count(estimate) AS withdrawals,
    count(*) FILTER (epoch_us(received_at) - epoch_us(issued_at) > 86400000000) AS late
FROM (SELECT DISTINCT * FROM corrections)
GROUP BY ALL
