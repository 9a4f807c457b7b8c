SELECT *,
    CASE description WHEN 'TypeA' THEN 'Personalized' WHEN 'TypeB' THEN 'Targeted' WHEN 'TypeC' THEN 'Mass' END
        AS campaign_type_label,
    DATE '2024-01-01' + (start_day - 1) AS start_date,
    DATE '2024-01-01' + (end_day - 1) AS end_date,
    end_day - start_day AS duration_days
FROM campaign_desc
