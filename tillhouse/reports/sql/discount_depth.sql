-- Sales per category and depth of discount.
SELECT category,
       CASE WHEN gross_amount <= 0 THEN 'no_gross'
            WHEN discount_amount < 0 THEN 'surcharge'
            WHEN discount_amount = 0 THEN 'none'
            WHEN discount_amount::DECIMAL(28, 2) * 10 < gross_amount THEN 'under_10'
            WHEN discount_amount::DECIMAL(28, 2) * 5 < gross_amount THEN 'under_20'
            ELSE '20_or_more' END AS band,
       count(*) AS lines,
       sum(quantity)::BIGINT AS units_sold,
       sum(gross_amount)::DECIMAL(28, 2) AS gross_revenue,
       sum(discount_amount)::DECIMAL(28, 2) AS discount_given,
       sum(net_amount)::DECIMAL(28, 2) AS net_revenue
FROM fact_orders JOIN dim_product USING (product_key)
GROUP BY ALL
