WITH cells AS (
    SELECT * FROM (SELECT is_fraud, risky_agency, risky_destination FROM ${booking_features})
    UNPIVOT (value FOR flag IN (risky_agency, risky_destination))
), expected AS (
    SELECT flag, unnest([false, false, true, true]) AS is_fraud,
        unnest([false, true, false, true]) AS value
    FROM unnest(['risky_agency', 'risky_destination']) AS names (flag)
)
SELECT e.flag, e.is_fraud, e.value, count(c.flag) AS row_count,
    row_count / greatest(sum(row_count) OVER (PARTITION BY e.flag, e.is_fraud), 1) AS share
FROM expected e LEFT JOIN cells c USING (flag, is_fraud, value)
GROUP BY e.flag, e.is_fraud, e.value
