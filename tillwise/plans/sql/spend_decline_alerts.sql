SELECT household_key,
    month_start,
    status,
    rolling_3m_spend,
    lag(rolling_3m_spend, 3) OVER (PARTITION BY household_key ORDER BY month_start) AS prior_3m_spend,
    1 - rolling_3m_spend / nullif(prior_3m_spend, 0) AS decline
FROM monthly_snapshots
QUALIFY status IN ('Active', 'At-Risk') AND prior_3m_spend > 0 AND 2 * rolling_3m_spend <= prior_3m_spend
