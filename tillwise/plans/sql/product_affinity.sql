WITH items AS (
    SELECT basket_id,
        product_id,
        count(*) OVER (PARTITION BY product_id) AS baskets,
        count(DISTINCT basket_id) OVER () AS all_baskets
    FROM (SELECT DISTINCT basket_id, product_id FROM clean_transactions)
)
SELECT a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS pair_baskets,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) * a.all_baskets / (a.baskets * b.baskets) AS lift
FROM items a
JOIN items b ON a.basket_id = b.basket_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets, a.all_baskets
HAVING count(*) >= 2 AND count(*) * 10000 >= a.all_baskets
