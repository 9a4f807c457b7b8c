SELECT f_score, avg((current_status = 'Churned')::INT) AS churn_rate FROM shopping_households GROUP BY ALL
