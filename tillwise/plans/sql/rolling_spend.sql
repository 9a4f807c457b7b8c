SELECT a.*, rolling_3m_spend FROM monthly_activity a JOIN monthly_snapshots USING (household_key, month_start)
