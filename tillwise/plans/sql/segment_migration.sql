WITH earlier AS (
    SELECT household_key,
        max(max(date)) OVER () - max(date) AS recency,
        percent_rank() OVER (ORDER BY count(DISTINCT basket_id), household_key) AS frequency_rank,
        CASE
            WHEN recency <= 7 AND frequency_rank > 0.75 THEN 'Champions'
            WHEN recency <= 14 AND frequency_rank > 0.5 THEN 'Loyalists'
            WHEN recency <= 14 THEN 'Potential Loyal'
            WHEN recency <= 30 THEN 'At Risk (Intervention)'
            WHEN recency <= 60 THEN 'Hibernating'
            ELSE 'Lost'
        END AS segment
    FROM clean_transactions
    WHERE date <= (SELECT max(date) - 90 FROM clean_transactions)
    GROUP BY household_key
)
SELECT coalesce(segment, 'New') AS from_segment,
    rfm_segment AS to_segment,
    count(*) AS households,
    sum(monetary)::DECIMAL(20, 2) AS monetary
FROM dim_rfm
LEFT JOIN earlier USING (household_key)
GROUP BY ALL
