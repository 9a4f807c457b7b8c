-- Clean lines with a quantity whose product has a promotion record for that store and week.
SELECT * FROM sales_lines JOIN build_dim_promotion USING (product_id, store_id, week_no) WHERE quantity IS NOT NULL
