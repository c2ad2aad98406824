-- Snapshot rows written per subscriber and table.
WITH t(object_name, row_count) AS (SELECT 'Sales.Invoices', (SELECT count(*) FROM invoices)
                                    UNION ALL SELECT 'Sales.Orders', (SELECT count(*) FROM sales_orders)),
        pairs AS (SELECT DISTINCT s.subscriber_id, t.object_name FROM subscriptions s JOIN t
                  ON s.object_name IS NULL OR s.object_name = t.object_name)
        SELECT p.subscriber_id, p.object_name, t.row_count FROM pairs p JOIN t USING (object_name)
