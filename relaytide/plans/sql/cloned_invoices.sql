-- Copies of delivery-method-3 invoices under keys shifted by the key span.
SELECT invoice_id + (SELECT max(invoice_id) - min(invoice_id) + 1 FROM invoices) AS invoice_id,
        invoice_id AS source_invoice_id, * EXCLUDE (invoice_id) FROM invoices WHERE delivery_method_id = 3
