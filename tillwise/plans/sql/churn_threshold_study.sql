SELECT *, p75 - p25 AS iqr, p75 + 1.5 * iqr AS upper_fence, 30 AS threshold_days, 30 / p50 AS median_multiple
FROM interval_stats
