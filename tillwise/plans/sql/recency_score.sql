SELECT *,
    CASE
        WHEN recency_days <= 7 THEN 5
        WHEN recency_days <= 14 THEN 4
        WHEN recency_days <= 30 THEN 3
        WHEN recency_days <= 60 THEN 2
        ELSE 1
    END AS r_score
FROM rfm_metrics
