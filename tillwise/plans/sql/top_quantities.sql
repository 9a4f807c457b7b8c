SELECT row_number() OVER (ORDER BY quantity DESC, product_id, sales_value NULLS LAST)::INT AS position,
    product_id,
    quantity,
    sales_value,
    coalesce(commodity_desc, 'UNKNOWN') AS commodity_desc
FROM merchandise_lines
LEFT JOIN product USING (product_id)
WHERE quantity IS NOT NULL
QUALIFY position <= 5
