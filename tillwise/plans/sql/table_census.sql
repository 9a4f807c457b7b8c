SELECT 'transaction_data' AS table_name, count(*) AS row_count, 12 AS column_count FROM transaction_data
UNION ALL SELECT 'hh_demographic', count(*), 8 FROM hh_demographic
UNION ALL SELECT 'product', count(*), 6 FROM product
UNION ALL SELECT 'campaign_desc', count(*), 4 FROM campaign_desc
UNION ALL SELECT 'campaign_table', count(*), 3 FROM campaign_table
UNION ALL SELECT 'coupon', count(*), 3 FROM coupon
UNION ALL SELECT 'coupon_redempt', count(*), 4 FROM coupon_redempt
UNION ALL SELECT 'causal_data', count(*), 5 FROM causal_data
