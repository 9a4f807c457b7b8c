SELECT * EXCLUDE (redeemer_sales_post) FROM redeemer_department_sales
