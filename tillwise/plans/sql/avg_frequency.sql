SELECT household_size_desc, avg(frequency) AS avg_frequency FROM shopping_households GROUP BY ALL
