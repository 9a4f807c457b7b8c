SELECT p25, p50, p75, iqr, upper_fence, threshold_days, median_multiple FROM churn_threshold_study
