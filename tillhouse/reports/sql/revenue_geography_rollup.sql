-- Revenue by place at four depths, each as a share of the place that encloses it.
WITH places AS (
    SELECT (3 - grouping(country) - grouping(state) - grouping(city))::INTEGER AS depth,
           country, state, city,
           count(DISTINCT customer_id) AS customers,
           sum(net_amount)::DECIMAL(28, 2) AS net_revenue
    FROM fact_orders JOIN dim_customer USING (customer_key)
    GROUP BY ROLLUP (country, state, city)
    HAVING count(*) > 0
)
SELECT place.*, place.net_revenue::DOUBLE / nullif(parent.net_revenue, 0)::DOUBLE AS parent_share
FROM places AS place
LEFT JOIN places AS parent
       ON parent.depth = place.depth - 1
      AND (parent.depth < 1 OR parent.country IS NOT DISTINCT FROM place.country)
      AND (parent.depth < 2 OR parent.state IS NOT DISTINCT FROM place.state)
