WITH training AS (
    SELECT * FROM booking_log
    WHERE CAST(booking_ts AS DATE) BETWEEN DATE '2023-08-01' AND DATE '2024-10-30'
), completed AS (
    SELECT booking_ref, booking_ts,
        coalesce(lead_time_days, (SELECT avg(lead_time_days) FROM training)) AS lead_time_days,
        coalesce(length_of_stay, (SELECT avg(length_of_stay) FROM training)) AS length_of_stay,
        coalesce(channel, (
            SELECT channel FROM training GROUP BY 1 ORDER BY count(channel) DESC, 1 LIMIT 1
        )) AS channel,
        coalesce(rate_class, (
            SELECT rate_class FROM training GROUP BY 1 ORDER BY count(rate_class) DESC, 1 LIMIT 1
        )) AS rate_class,
        list_count([l.lead_time_days, l.length_of_stay]) + list_count([l.channel, l.rate_class])
            AS had
    FROM booking_log l
)
SELECT * EXCLUDE (had),
    CAST(list_count([lead_time_days, length_of_stay]) + list_count([channel, rate_class]) - had
        AS INTEGER) AS filled
FROM completed
