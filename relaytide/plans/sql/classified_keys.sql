-- I, U or D per invoice key of the west node (before) and the publisher (after).
SELECT coalesce(a.invoice_id, b.invoice_id) AS invoice_id,
        CASE WHEN a.invoice_id IS NOT NULL AND b.invoice_id IS NOT NULL THEN 'U' WHEN b.invoice_id IS NOT NULL THEN 'D' ELSE 'I' END AS _op
        FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west') b FULL OUTER JOIN invoices a ON a.invoice_id = b.invoice_id
