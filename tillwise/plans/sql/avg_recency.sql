SELECT lifecycle_stage, avg(recency_days) AS avg_recency FROM shopping_households GROUP BY ALL
