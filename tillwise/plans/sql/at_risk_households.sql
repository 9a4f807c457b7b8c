SELECT m_score, count(*) FILTER (current_status = 'At-Risk') AS at_risk_households FROM shopping_households GROUP BY ALL
