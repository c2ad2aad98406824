-- Same, differs, missing or extra per invoice for the east and west nodes.
WITH e AS (SELECT coalesce(p.invoice_id, n.invoice_id) AS invoice_id,
        CASE WHEN p.invoice_id IS NULL THEN 'extra' WHEN n.invoice_id IS NULL THEN 'missing'
             WHEN p.invoice_id IS DISTINCT FROM n.invoice_id OR p.customer_id IS DISTINCT FROM n.customer_id OR p.bill_to_customer_id IS DISTINCT FROM n.bill_to_customer_id OR p.order_id IS DISTINCT FROM n.order_id OR p.delivery_method_id IS DISTINCT FROM n.delivery_method_id OR p.contact_person_id IS DISTINCT FROM n.contact_person_id OR p.accounts_person_id IS DISTINCT FROM n.accounts_person_id OR p.salesperson_person_id IS DISTINCT FROM n.salesperson_person_id OR p.packed_by_person_id IS DISTINCT FROM n.packed_by_person_id OR p.invoice_date IS DISTINCT FROM n.invoice_date OR p.customer_purchase_order_number IS DISTINCT FROM n.customer_purchase_order_number OR p.is_credit_note IS DISTINCT FROM n.is_credit_note OR p.credit_note_reason IS DISTINCT FROM n.credit_note_reason OR p.comments IS DISTINCT FROM n.comments OR p.delivery_instructions IS DISTINCT FROM n.delivery_instructions OR p.internal_comments IS DISTINCT FROM n.internal_comments OR p.total_dry_items IS DISTINCT FROM n.total_dry_items OR p.total_chiller_items IS DISTINCT FROM n.total_chiller_items OR p.delivery_run IS DISTINCT FROM n.delivery_run OR p.run_position IS DISTINCT FROM n.run_position OR p.returned_delivery_data IS DISTINCT FROM n.returned_delivery_data OR p.last_edited_by IS DISTINCT FROM n.last_edited_by OR p.last_edited_when IS DISTINCT FROM n.last_edited_when THEN 'differs' ELSE 'same' END AS status
        FROM invoices p FULL OUTER JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-east')) n ON p.invoice_id = n.invoice_id), w AS (SELECT coalesce(p.invoice_id, n.invoice_id) AS invoice_id,
        CASE WHEN p.invoice_id IS NULL THEN 'extra' WHEN n.invoice_id IS NULL THEN 'missing'
             WHEN p.invoice_id IS DISTINCT FROM n.invoice_id OR p.customer_id IS DISTINCT FROM n.customer_id OR p.bill_to_customer_id IS DISTINCT FROM n.bill_to_customer_id OR p.order_id IS DISTINCT FROM n.order_id OR p.delivery_method_id IS DISTINCT FROM n.delivery_method_id OR p.contact_person_id IS DISTINCT FROM n.contact_person_id OR p.accounts_person_id IS DISTINCT FROM n.accounts_person_id OR p.salesperson_person_id IS DISTINCT FROM n.salesperson_person_id OR p.packed_by_person_id IS DISTINCT FROM n.packed_by_person_id OR p.invoice_date IS DISTINCT FROM n.invoice_date OR p.customer_purchase_order_number IS DISTINCT FROM n.customer_purchase_order_number OR p.is_credit_note IS DISTINCT FROM n.is_credit_note OR p.credit_note_reason IS DISTINCT FROM n.credit_note_reason OR p.comments IS DISTINCT FROM n.comments OR p.delivery_instructions IS DISTINCT FROM n.delivery_instructions OR p.internal_comments IS DISTINCT FROM n.internal_comments OR p.total_dry_items IS DISTINCT FROM n.total_dry_items OR p.total_chiller_items IS DISTINCT FROM n.total_chiller_items OR p.delivery_run IS DISTINCT FROM n.delivery_run OR p.run_position IS DISTINCT FROM n.run_position OR p.returned_delivery_data IS DISTINCT FROM n.returned_delivery_data OR p.last_edited_by IS DISTINCT FROM n.last_edited_by OR p.last_edited_when IS DISTINCT FROM n.last_edited_when THEN 'differs' ELSE 'same' END AS status
        FROM invoices p FULL OUTER JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west')) n ON p.invoice_id = n.invoice_id)
        SELECT coalesce(e.invoice_id, w.invoice_id) AS invoice_id, e.status AS east_status, w.status AS west_status
        FROM e FULL OUTER JOIN w ON e.invoice_id = w.invoice_id
