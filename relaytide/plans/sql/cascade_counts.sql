-- Rows before, deleted and after when credit notes are deleted with their children.
SELECT table_name, rows_before, rows_deleted, rows_before - rows_deleted AS rows_after FROM (WITH doomed AS (SELECT invoice_id FROM invoices WHERE coalesce(is_credit_note, false))
        SELECT 'invoices' AS table_name, (SELECT count(*) FROM invoices) AS rows_before,
          (SELECT count(*) FROM doomed) AS rows_deleted, NULL AS rows_after
        UNION ALL SELECT 'invoice_lines', (SELECT count(*) FROM invoice_lines),
          (SELECT count(*) FROM invoice_lines WHERE invoice_id IN (SELECT invoice_id FROM doomed)), NULL
        UNION ALL SELECT 'customer_transactions', (SELECT count(*) FROM customer_transactions),
          (SELECT count(*) FROM customer_transactions WHERE invoice_id IN (SELECT invoice_id FROM doomed)), NULL)
