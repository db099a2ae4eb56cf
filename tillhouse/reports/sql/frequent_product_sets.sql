-- Sets of two to four products that lie in at least 25 orders, grown one product at a time.
WITH held AS (
    SELECT DISTINCT order_id, order_item_id AS product FROM fact_orders
), twos AS (
    SELECT order_id, [a.product, b.product] AS members
    FROM held AS a JOIN held AS b USING (order_id)
    WHERE a.product < b.product
    QUALIFY count(*) OVER (PARTITION BY a.product, b.product) >= 25
), threes AS (
    SELECT order_id, list_append(twos.members, product) AS members
    FROM twos JOIN held USING (order_id)
    WHERE twos.members[2] < product
    QUALIFY count(*) OVER (PARTITION BY twos.members, product) >= 25
), fours AS (
    SELECT order_id, list_append(threes.members, product) AS members
    FROM threes JOIN held USING (order_id)
    WHERE threes.members[3] < product
    QUALIFY count(*) OVER (PARTITION BY threes.members, product) >= 25
)
SELECT members AS product_ids,
       len(members)::INTEGER AS set_size,
       count(*) AS baskets,
       count(*) / (SELECT count(DISTINCT order_id) FROM held) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY members
