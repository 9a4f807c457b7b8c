SELECT department,
    display,
    mailer,
    sum(quantity)::BIGINT AS units,
    sum(if(display = '0' AND mailer = '0', units, 0)) OVER (PARTITION BY department)::BIGINT AS baseline_units,
    coalesce((units - baseline_units) / nullif(baseline_units, 0), 0) AS lift
FROM tracked_lines
GROUP BY department, display, mailer
