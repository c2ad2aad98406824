-- Key, date and edit time of every row on every node.
SELECT 'publisher' AS node, invoice_id, invoice_date, last_edited_when FROM invoices
        UNION ALL SELECT node, invoice_id, invoice_date, last_edited_when FROM replica_invoices
        WHERE node IN ('replica-east', 'replica-west')
