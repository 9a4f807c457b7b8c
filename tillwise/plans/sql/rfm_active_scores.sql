SELECT *,
    CASE
        WHEN r_score = 5 AND f_score = 4 THEN 'Champion'
        WHEN r_score >= 4 AND f_score >= 3 THEN 'Loyalist'
        WHEN r_score >= 4 THEN 'Potential Loyal'
        WHEN r_score = 3 THEN 'At Risk (Intervention)'
        WHEN r_score = 2 THEN 'Hibernating'
        ELSE 'Lost'
    END AS segment
FROM fm_scores_active
