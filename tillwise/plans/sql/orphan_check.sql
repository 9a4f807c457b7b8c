WITH pointers (fact_table, key_column, key) AS (
    SELECT 'fact_transactions', 'product_id', product_id FROM clean_transactions
    UNION ALL SELECT 'fact_transactions', 'household_key', household_key FROM clean_transactions
    UNION ALL SELECT 'fact_redemptions', 'household_key', household_key FROM fact_redemptions
    UNION ALL SELECT 'fact_redemptions', 'campaign', campaign FROM fact_redemptions
    UNION ALL SELECT 'fact_campaign_enrollment', 'household_key', household_key FROM fact_campaign_enrollment
    UNION ALL SELECT 'fact_campaign_enrollment', 'campaign', campaign FROM fact_campaign_enrollment
), known (key_column, key) AS (
    SELECT 'product_id', product_id FROM product
    UNION SELECT 'campaign', campaign FROM campaign_desc
    UNION SELECT 'household_key', household_key FROM transaction_data
), checks (fact_table, key_column) AS (
    VALUES ('fact_transactions', 'product_id'), ('fact_transactions', 'household_key'),
        ('fact_redemptions', 'household_key'), ('fact_redemptions', 'campaign'),
        ('fact_campaign_enrollment', 'household_key'), ('fact_campaign_enrollment', 'campaign')
)
SELECT fact_table,
    key_column,
    count(pointers.key) AS checked_rows,
    count(pointers.key) FILTER (known.key IS NULL) AS orphan_rows,
    count(DISTINCT pointers.key) FILTER (known.key IS NULL) AS orphan_keys
FROM checks
LEFT JOIN pointers USING (fact_table, key_column)
LEFT JOIN known USING (key_column, key)
GROUP BY ALL
