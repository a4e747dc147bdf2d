-- standalone
SELECT year(o.order_date)::INT AS year, month(o.order_date)::INT AS month, count(*) AS shipments,
       avg(datediff('day', o.order_date, s.ship_date)) AS avg_dispatch_days,
       max(datediff('day', o.order_date, s.ship_date))::INT AS max_dispatch_days,
       avg(datediff('day', s.ship_date, s.delivery_date)) AS avg_transit_days,
       max(datediff('day', s.ship_date, s.delivery_date))::INT AS max_transit_days
FROM shipments s JOIN sales_orders o USING (order_id)
WHERE o.order_date IS NOT NULL GROUP BY 1, 2
