SELECT income_desc, avg(monetary) AS avg_monetary FROM shopping_households GROUP BY ALL
