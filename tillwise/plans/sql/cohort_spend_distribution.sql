SELECT campaign,
    cohort,
    count(*) AS households,
    avg(change) AS mean_change,
    stddev_samp(change) AS std_change,
    quantile_cont(change, 0.25) AS p25,
    quantile_cont(change, 0.5) AS p50,
    quantile_cont(change, 0.75) AS p75
FROM (SELECT *, (post_sales - pre_sales)::DOUBLE AS change FROM member_sales)
GROUP BY campaign, cohort
