-- standalone
SELECT o.order_id, o.order_date, o.status,
       EXISTS (SELECT 1 FROM invoices i WHERE i.order_id = o.order_id) AS has_invoice,
       EXISTS (SELECT 1 FROM shipments s WHERE s.order_id = o.order_id) AS has_shipment
FROM sales_orders o
WHERE strip_accents(lower(trim(o.status))) IN ('confirmado', 'en transito', 'entregado')
  AND NOT (EXISTS (SELECT 1 FROM invoices i WHERE i.order_id = o.order_id)
           AND EXISTS (SELECT 1 FROM shipments s WHERE s.order_id = o.order_id))
