WITH judged AS (
    SELECT booking_ref, is_fraud,
        CASE WHEN booking_ref IS NULL THEN 'no_reference'
            WHEN (CAST(booking_ts AS DATE) BETWEEN DATE '2023-08-01' AND DATE '2024-10-30')
                IS NOT TRUE THEN 'outside_period'
            WHEN lead_time_days IS NULL OR lead_time_days > 302 THEN 'lead_time'
            WHEN NOT is_fraud AND application IS DISTINCT FROM 'web' THEN 'not_web' END AS failed
    FROM ${labelled_versions}
), outcomes AS (
    SELECT is_fraud, coalesce(failed,
        if(row_number() OVER (PARTITION BY booking_ref, failed) = 1, 'kept', 'later_version'))
        AS outcome
    FROM judged
), expected AS (
    SELECT outcome, unnest([false, true]) AS is_fraud
    FROM unnest(['no_reference', 'outside_period', 'lead_time', 'not_web', 'later_version', 'kept'])
        AS names (outcome)
)
SELECT e.outcome, e.is_fraud, count(o.outcome) AS row_count
FROM expected e LEFT JOIN outcomes o ON o.outcome = e.outcome AND o.is_fraud = e.is_fraud
GROUP BY ALL
