WITH lines AS (
    SELECT *,
        min(month_start) OVER (PARTITION BY household_key) AS cohort_month,
        date_diff('month', cohort_month, month_start) AS months_since,
        date_diff('month', cohort_month, max(month_start) OVER ()) AS months_followed
    FROM sales_lines
), cells AS (
    SELECT cohort_month,
        unnest(generate_series(0, months_followed))::INT AS months_since,
        count(DISTINCT household_key) AS cohort_households
    FROM lines
    GROUP BY cohort_month, months_followed
)
SELECT cells.*,
    count(DISTINCT household_key) AS shopping_households,
    shopping_households / cohort_households AS retention,
    coalesce(sum(sales), 0)::DECIMAL(20, 2) AS gross_sales
FROM cells
LEFT JOIN lines USING (cohort_month, months_since)
GROUP BY 1, 2, 3
