SELECT * EXCLUDE (baseline), coalesce((avg_units - baseline) / nullif(baseline, 0), 0) AS lift
FROM (
    SELECT display,
        mailer,
        count(*) AS lines,
        sum(quantity)::BIGINT AS units,
        avg(quantity) AS avg_units,
        (SELECT avg(quantity) FROM tracked_lines WHERE display = '0' AND mailer = '0') AS baseline
    FROM tracked_lines
    GROUP BY display, mailer
)
