SELECT count(*) AS intervals,
    avg(days_between) AS mean_days,
    stddev_samp(days_between) AS std_days,
    min(days_between) AS min_days,
    max(days_between) AS max_days,
    quantile_cont(days_between, 0.25) AS p25,
    quantile_cont(days_between, 0.5) AS p50,
    quantile_cont(days_between, 0.75) AS p75,
    quantile_cont(days_between, 0.9) AS p90,
    quantile_cont(days_between, 0.95) AS p95,
    quantile_cont(days_between, 0.99) AS p99
FROM purchase_intervals
