WITH levelled AS (SELECT booking_ref, booking_ts, coalesce(channel, '0') AS level FROM booking_log),
fitted AS (
    SELECT *, (
        SELECT coalesce(list(DISTINCT level ORDER BY level), []) FROM levelled
        WHERE CAST(booking_ts AS DATE) BETWEEN DATE '2023-08-01' AND DATE '2024-10-30'
    ) AS vocabulary
    FROM levelled
)
SELECT booking_ref, booking_ts, level,
    [CAST(known = level AS INTEGER) FOR known IN vocabulary] AS indicators,
    NOT list_contains(vocabulary, level) AS unseen
FROM fitted
