SELECT DATE '2024-01-01' + (day_no - 1) AS date,
    day_no,
    isodow(date)::INT AS day_of_week,
    dayname(date) AS day_name,
    day(date)::INT AS day_of_month,
    weekofyear(date)::INT AS week_of_year,
    month(date)::INT AS month,
    monthname(date) AS month_name,
    strftime(date, '%b') AS month_short,
    quarter(date)::INT AS quarter,
    'Q' || quarter(date) AS quarter_name,
    year(date)::INT AS year,
    strftime(date, '%Y-%m') AS year_month,
    isodow(date) IN (6, 7) AS is_weekend
FROM (SELECT unnest(generate_series(min(day_no), max(day_no)))::INT AS day_no FROM transaction_data)
