SELECT segment,
    count(*) AS households,
    avg(recency_days) AS avg_days_inactive,
    row_number() OVER (ORDER BY avg(recency_days), segment)::INT AS position
FROM rfm_active_scores
GROUP BY segment
