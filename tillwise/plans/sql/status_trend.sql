SELECT month_start, status, count(*) AS households FROM monthly_snapshots GROUP BY ALL
