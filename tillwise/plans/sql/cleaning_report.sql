SELECT count(*) AS rows_in,
    count(*) FILTER (reject_reason = 'fuel') AS fuel_rows,
    count(*) FILTER (reject_reason = 'points') AS points_rows,
    count(*) FILTER (reject_reason = 'over_cap') AS over_cap_rows,
    count(*) FILTER (reject_reason = 'discount') AS discount_rows,
    count(*) FILTER (reject_reason = 'after_cutoff') AS after_cutoff_rows,
    count(*) FILTER (reject_reason IS NULL) AS rows_out,
    coalesce(sum(sales_value), 0)::DECIMAL(20, 2) AS sales_in,
    coalesce(sum(sales_value) FILTER (reject_reason IS NULL), 0)::DECIMAL(20, 2) AS sales_out,
    coalesce(100 * sales_out / nullif(sales_in, 0), 0) AS revenue_kept_pct
FROM labelled_lines
