SELECT * FROM enrich_commodity WHERE quantity > 10000 AND sales_value < 5
