-- The households with clean lines, with all their attributes.
SELECT * FROM dim_rfm JOIN customer_current USING (household_key) JOIN dim_household USING (household_key)
