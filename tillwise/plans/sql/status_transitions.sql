SELECT later.month_start,
    earlier.status AS from_status,
    later.status AS to_status,
    count(*) AS households,
    count(*) / sum(count(*)) OVER (PARTITION BY later.month_start, earlier.status) AS share,
    sum(earlier.rolling_3m_spend)::DECIMAL(20, 2) AS prior_3m_spend
FROM monthly_snapshots later
JOIN monthly_snapshots earlier
    ON earlier.household_key = later.household_key AND earlier.month_end + 1 = later.month_start
GROUP BY later.month_start, earlier.status, later.status
