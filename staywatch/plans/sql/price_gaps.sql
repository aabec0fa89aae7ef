SELECT s.*, r.adr, p.hotel_code IS NOT NULL AS has_baseline,
    coalesce(if(isfinite(hotel_cost_avg) AND hotel_cost_avg != 0,
        (r.adr - hotel_cost_avg) / hotel_cost_avg, NULL), 0) AS price_gap_month,
    coalesce(if(isfinite(hotel_cost_avg_year) AND hotel_cost_avg_year != 0,
        (r.adr - hotel_cost_avg_year) / hotel_cost_avg_year, NULL), 0) AS price_gap_year,
    coalesce(if(isfinite(cluster_cost_avg) AND cluster_cost_avg != 0,
        (r.adr - cluster_cost_avg) / cluster_cost_avg, NULL), 0) AS price_gap_cluster
FROM (
    SELECT DISTINCT booking_ref, hotel_code, CAST(month(checkin) AS INTEGER) AS checkin_month
    FROM booking_log WHERE booking_ref IS NOT NULL
) s
LEFT JOIN ${booking_daily_rate} r ON r.booking_ref = s.booking_ref
LEFT JOIN (SELECT DISTINCT * FROM price_stats) p
    ON p.hotel_code = s.hotel_code AND p.arrival_month = s.checkin_month
