SELECT * FROM monthly_snapshots
