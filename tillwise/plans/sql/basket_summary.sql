SELECT * EXCLUDE (hhmm),
    hhmm // 100 AS trans_hour,
    hhmm % 100 AS trans_minute,
    printf('%02d:%02d', trans_hour, trans_minute) AS time_label
FROM (
    SELECT basket_id, household_key, store_id, date,
        count(*) AS lines,
        coalesce(sum(quantity), 0)::BIGINT AS units,
        sum(sales)::DECIMAL(20, 2) AS gross_sales,
        coalesce(sum(total_discount_abs), 0)::DECIMAL(20, 2) AS total_discount,
        min(trans_time) FILTER (trans_time BETWEEN 0 AND 2359 AND trans_time % 100 < 60) AS hhmm
    FROM sales_lines
    GROUP BY ALL
)
