SELECT metric,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM (
    SELECT unnest(['quantity', 'sales_value', 'retail_disc', 'coupon_disc', 'trans_time']) AS metric,
        unnest([quantity, sales_value, retail_disc, coupon_disc, trans_time])::DOUBLE AS value
    -- The extra row of nulls lists the metrics even when there are no lines.
    FROM (SELECT * FROM merchandise_lines UNION ALL BY NAME SELECT NULL AS quantity)
)
GROUP BY metric
