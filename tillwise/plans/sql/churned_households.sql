SELECT hh_comp_desc, count(*) FILTER (current_status = 'Churned') AS churned_households
FROM shopping_households
GROUP BY ALL
