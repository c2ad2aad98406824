-- Order lines, invoices and backorder links pointing to missing orders.
WITH o AS (SELECT order_id FROM sales_orders WHERE order_id IS NOT NULL)
        SELECT 'order_lines' AS child_table, 'order_id' AS child_column, order_line_id AS child_id, order_id AS missing_id
        FROM order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM o)
        UNION ALL SELECT 'invoices', 'order_id', invoice_id, order_id FROM invoices
        WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM o)
        UNION ALL SELECT 'sales_orders', 'backorder_order_id', order_id, backorder_order_id FROM sales_orders
        WHERE backorder_order_id IS NOT NULL AND backorder_order_id NOT IN (SELECT order_id FROM o)
