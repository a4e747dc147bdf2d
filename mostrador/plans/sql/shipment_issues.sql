-- standalone
WITH s AS (
    SELECT s.shipment_id, s.order_id, s.ship_date, s.delivery_date,
           strip_accents(lower(trim(s.status))) AS ship_key,
           o.order_date, strip_accents(lower(trim(o.status))) AS order_key
    FROM shipments s LEFT JOIN sales_orders o USING (order_id)
),
r AS (
    SELECT shipment_id, order_id, list_sort(list_filter([
        CASE WHEN ship_key = 'entregado' AND delivery_date IS NULL THEN 'delivered_without_date' END,
        CASE WHEN delivery_date < ship_date THEN 'delivery_before_ship' END,
        CASE WHEN ship_date < order_date THEN 'ship_before_order' END,
        CASE WHEN order_key IS NOT NULL AND (order_key || '|' || ship_key) NOT IN
             ('entregado|entregado', 'en transito|en transito', 'confirmado|pendiente', 'pendiente|pendiente', 'cancelado|devuelto')
             THEN 'status_mismatch' END], lambda x: x IS NOT NULL)) AS reasons
    FROM s
)
SELECT * FROM r WHERE len(reasons) > 0
