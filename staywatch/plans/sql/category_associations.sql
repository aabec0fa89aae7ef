WITH cells AS MATERIALIZED (
    SELECT row_id, name, value FROM (SELECT row_number() OVER () AS row_id, * FROM booking_log)
    UNPIVOT (value FOR name IN
        (channel, client_ip_country, destination_code, interface, rate_class, source_market))
), observed AS (
    SELECT x.name AS column_a, y.name AS column_b, x.value AS a, y.value AS b, count(*) AS found
    FROM cells x JOIN cells y ON x.row_id = y.row_id AND x.name < y.name
    GROUP BY ALL
), grid AS (
    SELECT column_a, column_b, a, b, coalesce(found, 0) AS found,
        a_total * b_total / sum(found) OVER (PARTITION BY column_a, column_b) AS expected
    FROM (SELECT column_a, column_b, a, sum(found) AS a_total FROM observed GROUP BY ALL)
    JOIN (SELECT column_a, column_b, b, sum(found) AS b_total FROM observed GROUP BY ALL)
        USING (column_a, column_b)
    LEFT JOIN observed USING (column_a, column_b, a, b)
)
SELECT column_a, column_b, CAST(sum(found) AS BIGINT) AS row_count,
    count(DISTINCT a) AS levels_a, count(DISTINCT b) AS levels_b,
    if(least(levels_a, levels_b) > 1, sum(pow(found - expected, 2) / expected), NULL) AS chi_square,
    sqrt(chi_square / (row_count * (least(levels_a, levels_b) - 1))) AS cramers_v
FROM grid
GROUP BY column_a, column_b
