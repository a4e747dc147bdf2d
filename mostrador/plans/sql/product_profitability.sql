SELECT product_id, sum(quantity)::BIGINT AS units, sum(revenue) AS revenue, sum(quantity * unit_cost) AS cost,
       sum(margin) AS margin, sum(margin) / nullif(sum(revenue), 0) AS margin_ratio
FROM fact GROUP BY product_id
