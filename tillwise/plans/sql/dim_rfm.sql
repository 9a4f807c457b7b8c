SELECT *,
    greatest(1, ceil(4 * percent_rank() OVER (ORDER BY frequency, household_key)))::INT AS f_score,
    greatest(1, ceil(4 * percent_rank() OVER (ORDER BY monetary, household_key)))::INT AS m_score,
    concat(r_score, f_score, m_score) AS rfm_score,
    CASE
        WHEN r_score = 5 AND f_score = 4 THEN 'Champions'
        WHEN r_score >= 4 AND f_score >= 3 THEN 'Loyalists'
        WHEN r_score >= 4 THEN 'Potential Loyal'
        WHEN r_score = 3 THEN 'At Risk (Intervention)'
        WHEN r_score = 2 THEN 'Hibernating'
        ELSE 'Lost'
    END AS rfm_segment,
    CASE WHEN r_score >= 4 THEN 'Active' WHEN r_score = 3 THEN 'At-Risk' ELSE 'Churned' END AS lifecycle_stage
FROM recency_score
