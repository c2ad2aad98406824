-- Orders of the current replica that no invoice of the current replica belongs to, with their lines and worth.
WITH o AS (
{replicated_orders}
), i AS (
{replicated_invoices}
), l AS (
  SELECT order_id, count(*) AS lines, sum(quantity * coalesce(unit_price, 0)) AS amount FROM order_lines GROUP BY order_id
)
SELECT o.order_id, o.customer_id, o.order_date, o.expected_delivery_date, coalesce(l.lines, 0), coalesce(l.amount, 0.0)
FROM o LEFT JOIN l USING (order_id)
WHERE NOT EXISTS (SELECT 1 FROM i WHERE i.order_id = o.order_id)
