SELECT * EXCLUDE (redeemer_sales_pre) FROM redeemer_department_sales
