SELECT age_desc, count(*) FILTER (current_status = 'Active') AS active_households FROM shopping_households GROUP BY ALL
