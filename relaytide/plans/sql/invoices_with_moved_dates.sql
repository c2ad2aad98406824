-- Invoices with the date moved and the edit stamped where invoice_id % 10 = 1.
SELECT * REPLACE (CASE WHEN invoice_id % 10 = 1 THEN invoice_date + 1 ELSE invoice_date END AS invoice_date, CASE WHEN invoice_id % 10 = 1 THEN TIMESTAMP '2026-01-02 00:00:00' ELSE last_edited_when END AS last_edited_when) FROM invoices
