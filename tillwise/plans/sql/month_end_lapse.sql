SELECT c.*, month_end, lapsed_days FROM carry_last_purchase c JOIN monthly_snapshots USING (household_key, month_start)
