-- Pairs of products that share at least five orders.
WITH held AS (
    SELECT DISTINCT order_id, order_item_id AS product FROM fact_orders
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS holding FROM held
)
SELECT a.product AS product_a, b.product AS product_b,
       count(*) AS baskets,
       count(*) / a.holding AS confidence_a_to_b,
       count(*) / b.holding AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT order_id) FROM held) / (a.holding * b.holding) AS lift
FROM counted AS a JOIN counted AS b USING (order_id)
WHERE a.product < b.product
GROUP BY a.product, b.product, a.holding, b.holding
HAVING count(*) >= 5
