SELECT month_start,
    department,
    sum(sales)::DECIMAL(20, 2) AS gross_sales,
    coalesce(gross_sales / nullif(sum(gross_sales) OVER (PARTITION BY month_start), 0), 0) AS sales_share,
    sum(if(brand = 'Private', sales, 0))::DECIMAL(20, 2) AS private_sales,
    coalesce(private_sales / nullif(gross_sales, 0), 0) AS private_label_share
FROM sales_lines
GROUP BY month_start, department
