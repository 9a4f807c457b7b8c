SELECT date_trunc('month', date)::DATE AS month_start,
    coalesce(sum(sales_value), 0)::DECIMAL(20, 2) AS raw_sales,
    count(DISTINCT basket_id) AS raw_baskets,
    coalesce(sum(sales_value) FILTER (reject_reason IS NULL), 0)::DECIMAL(20, 2) AS clean_sales,
    count(DISTINCT basket_id) FILTER (reject_reason IS NULL) AS clean_baskets,
    raw_sales / raw_baskets AS raw_basket_value,
    coalesce(clean_sales / nullif(clean_baskets, 0), 0) AS clean_basket_value,
    coalesce((raw_basket_value - clean_basket_value) / nullif(clean_basket_value, 0), 0) AS distortion
FROM labelled_lines
WHERE date <= DATE '2025-11-30'
GROUP BY 1
