WITH priced AS (
    SELECT * FROM (
        SELECT DISTINCT booking_ref, hotel_code, CAST(month(checkin) AS INTEGER) AS arrival_month
        FROM booking_log WHERE hotel_code IS NOT NULL AND checkin IS NOT NULL
    ) JOIN ${booking_daily_rate} USING (booking_ref)
    WHERE adr > 0
), monthly AS (
    SELECT hotel_code, arrival_month, count(*) AS stays, max(adr) AS hotel_cost_max,
        avg(adr) AS hotel_cost_avg, if(stddev(adr) < 1e-6, 0, stddev(adr)) AS hotel_cost_dev
    FROM priced GROUP BY hotel_code, arrival_month
), yearly AS (
    SELECT hotel_code, max(adr) AS hotel_cost_max_year, avg(adr) AS hotel_cost_avg_year,
        if(stddev(adr) < 1e-6, 0, stddev(adr)) AS hotel_cost_dev_year
    FROM priced GROUP BY hotel_code
)
SELECT * FROM monthly JOIN yearly USING (hotel_code)
