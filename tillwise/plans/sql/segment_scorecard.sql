SELECT rfm_segment,
    lifecycle_stage,
    count(*) AS households,
    avg(recency_days) AS avg_recency,
    avg(frequency) AS avg_frequency,
    avg(monetary) AS avg_monetary,
    sum(monetary)::DECIMAL(20, 2) AS gross_sales,
    coalesce(gross_sales / nullif(sum(gross_sales) OVER (), 0), 0) AS sales_contribution,
    concat(
        if(count(DISTINCT r_score) = 1, min(r_score), NULL),
        if(count(DISTINCT f_score) = 1, min(f_score), NULL),
        if(count(DISTINCT m_score) = 1, min(m_score), NULL)
    ) AS score_display
FROM dim_rfm
GROUP BY rfm_segment, lifecycle_stage
