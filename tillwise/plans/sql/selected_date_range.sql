SELECT year,
    quarter,
    strftime(min(date), '%b %-d, %Y') || ' - ' || strftime(max(date), '%b %-d, %Y') AS selected_date_range
FROM dim_calendar
GROUP BY ALL
