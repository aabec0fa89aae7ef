WITH spans AS (
    SELECT lead_time_days, length_of_stay,
        min(lead_time_days) OVER () AS lead_low,
        max(lead_time_days) OVER () - lead_low AS lead_span,
        min(length_of_stay) OVER () AS stay_low,
        max(length_of_stay) OVER () - stay_low AS stay_span
    FROM booking_log
    WHERE lead_time_days IS NOT NULL AND length_of_stay IS NOT NULL
), binned AS (
    SELECT
        CAST(least(20 * (lead_time_days - lead_low) // greatest(lead_span, 1), 19) AS INTEGER)
            AS lead_bin,
        CAST(least(20 * (length_of_stay - stay_low) // greatest(stay_span, 1), 19) AS INTEGER)
            AS stay_bin,
        lead_low + lead_bin * lead_span / 20 AS lead_start,
        stay_low + stay_bin * stay_span / 20 AS stay_start
    FROM spans
)
SELECT *, count(*) AS row_count FROM binned GROUP BY ALL
