-- Invoice lines and transactions whose invoice does not exist.
SELECT 'invoice_lines' AS child_table, invoice_line_id AS child_id, invoice_id FROM invoice_lines
        WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL)
        UNION ALL SELECT 'customer_transactions', customer_transaction_id, invoice_id FROM customer_transactions
        WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL)
