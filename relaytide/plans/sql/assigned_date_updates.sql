-- The date-moving statement on every seventh invoice, captured per statement.
SELECT invoice_id, 'U' AS _op, ['invoice_date', 'last_edited_when'] AS _updated,
        invoice_date + 1 AS invoice_date, TIMESTAMP '2026-01-02 00:00:00' AS last_edited_when
        FROM invoices WHERE invoice_id % 7 = 0
