-- Keys whose value differs from the publisher, per node and column.
SELECT 'replica-east' AS node, 'customer_id' AS column_name, count(*) FILTER (WHERE p.customer_id IS DISTINCT FROM r.customer_id) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-east')) r USING (invoice_id) UNION ALL SELECT 'replica-east' AS node, 'bill_to_customer_id' AS column_name, count(*) FILTER (WHERE p.bill_to_customer_id IS DISTINCT FROM r.bill_to_customer_id) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-east')) r USING (invoice_id) UNION ALL SELECT 'replica-east' AS node, 'order_id' AS column_name, count(*) FILTER (WHERE p.order_id IS DISTINCT FROM r.order_id) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-east')) r USING (invoice_id) UNION ALL SELECT 'replica-east' AS node, 'delivery_method_id' AS column_name, count(*) FILTER (WHERE p.delivery_method_id IS DISTINCT FROM r.delivery_method_id) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-east')) r USING (invoice_id) UNION ALL SELECT 'replica-east' AS node, 'contact_person_id' AS column_name, count(*) FILTER (WHERE p.contact_person_id IS DISTINCT FROM r.contact_person_id) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-east')) r USING (invoice_id) UNION ALL SELECT 'replica-east' AS node, 'accounts_person_id' AS column_name, count(*) FILTER (WHERE p.accounts_person_id IS DISTINCT FROM r.accounts_person_id) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-east')) r USING (invoice_id) UNION ALL SELECT 'replica-east' AS node, 'salesperson_person_id' AS column_name, count(*) FILTER (WHERE p.salesperson_person_id IS DISTINCT FROM r.salesperson_person_id) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-east')) r USING (invoice_id) UNION ALL SELECT 'replica-east' AS node, 'packed_by_person_id' AS column_name, count(*) FILTER (WHERE p.packed_by_person_id IS DISTINCT FROM r.packed_by_person_id) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-east')) r USING (invoice_id) UNION ALL SELECT 'replica-east' AS node, 'invoice_date' AS column_name, count(*) FILTER (WHERE p.invoice_date IS DISTINCT FROM r.invoice_date) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-east')) r USING (invoice_id) UNION ALL SELECT 'replica-east' AS node, 'customer_purchase_order_number' AS column_name, count(*) FILTER (WHERE p.customer_purchase_order_number IS DISTINCT FROM r.customer_purchase_order_number) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-east')) r USING (invoice_id) UNION ALL SELECT 'replica-east' AS node, 'is_credit_note' AS column_name, count(*) FILTER (WHERE p.is_credit_note IS DISTINCT FROM r.is_credit_note) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-east')) r USING (invoice_id) UNION ALL SELECT 'replica-east' AS node, 'credit_note_reason' AS column_name, count(*) FILTER (WHERE p.credit_note_reason IS DISTINCT FROM r.credit_note_reason) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-east')) r USING (invoice_id) UNION ALL SELECT 'replica-east' AS node, 'comments' AS column_name, count(*) FILTER (WHERE p.comments IS DISTINCT FROM r.comments) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-east')) r USING (invoice_id) UNION ALL SELECT 'replica-east' AS node, 'delivery_instructions' AS column_name, count(*) FILTER (WHERE p.delivery_instructions IS DISTINCT FROM r.delivery_instructions) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-east')) r USING (invoice_id) UNION ALL SELECT 'replica-east' AS node, 'internal_comments' AS column_name, count(*) FILTER (WHERE p.internal_comments IS DISTINCT FROM r.internal_comments) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-east')) r USING (invoice_id) UNION ALL SELECT 'replica-east' AS node, 'total_dry_items' AS column_name, count(*) FILTER (WHERE p.total_dry_items IS DISTINCT FROM r.total_dry_items) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-east')) r USING (invoice_id) UNION ALL SELECT 'replica-east' AS node, 'total_chiller_items' AS column_name, count(*) FILTER (WHERE p.total_chiller_items IS DISTINCT FROM r.total_chiller_items) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-east')) r USING (invoice_id) UNION ALL SELECT 'replica-east' AS node, 'delivery_run' AS column_name, count(*) FILTER (WHERE p.delivery_run IS DISTINCT FROM r.delivery_run) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-east')) r USING (invoice_id) UNION ALL SELECT 'replica-east' AS node, 'run_position' AS column_name, count(*) FILTER (WHERE p.run_position IS DISTINCT FROM r.run_position) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-east')) r USING (invoice_id) UNION ALL SELECT 'replica-east' AS node, 'returned_delivery_data' AS column_name, count(*) FILTER (WHERE p.returned_delivery_data IS DISTINCT FROM r.returned_delivery_data) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-east')) r USING (invoice_id) UNION ALL SELECT 'replica-east' AS node, 'last_edited_by' AS column_name, count(*) FILTER (WHERE p.last_edited_by IS DISTINCT FROM r.last_edited_by) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-east')) r USING (invoice_id) UNION ALL SELECT 'replica-east' AS node, 'last_edited_when' AS column_name, count(*) FILTER (WHERE p.last_edited_when IS DISTINCT FROM r.last_edited_when) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-east')) r USING (invoice_id) UNION ALL SELECT 'replica-west' AS node, 'customer_id' AS column_name, count(*) FILTER (WHERE p.customer_id IS DISTINCT FROM r.customer_id) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west')) r USING (invoice_id) UNION ALL SELECT 'replica-west' AS node, 'bill_to_customer_id' AS column_name, count(*) FILTER (WHERE p.bill_to_customer_id IS DISTINCT FROM r.bill_to_customer_id) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west')) r USING (invoice_id) UNION ALL SELECT 'replica-west' AS node, 'order_id' AS column_name, count(*) FILTER (WHERE p.order_id IS DISTINCT FROM r.order_id) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west')) r USING (invoice_id) UNION ALL SELECT 'replica-west' AS node, 'delivery_method_id' AS column_name, count(*) FILTER (WHERE p.delivery_method_id IS DISTINCT FROM r.delivery_method_id) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west')) r USING (invoice_id) UNION ALL SELECT 'replica-west' AS node, 'contact_person_id' AS column_name, count(*) FILTER (WHERE p.contact_person_id IS DISTINCT FROM r.contact_person_id) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west')) r USING (invoice_id) UNION ALL SELECT 'replica-west' AS node, 'accounts_person_id' AS column_name, count(*) FILTER (WHERE p.accounts_person_id IS DISTINCT FROM r.accounts_person_id) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west')) r USING (invoice_id) UNION ALL SELECT 'replica-west' AS node, 'salesperson_person_id' AS column_name, count(*) FILTER (WHERE p.salesperson_person_id IS DISTINCT FROM r.salesperson_person_id) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west')) r USING (invoice_id) UNION ALL SELECT 'replica-west' AS node, 'packed_by_person_id' AS column_name, count(*) FILTER (WHERE p.packed_by_person_id IS DISTINCT FROM r.packed_by_person_id) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west')) r USING (invoice_id) UNION ALL SELECT 'replica-west' AS node, 'invoice_date' AS column_name, count(*) FILTER (WHERE p.invoice_date IS DISTINCT FROM r.invoice_date) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west')) r USING (invoice_id) UNION ALL SELECT 'replica-west' AS node, 'customer_purchase_order_number' AS column_name, count(*) FILTER (WHERE p.customer_purchase_order_number IS DISTINCT FROM r.customer_purchase_order_number) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west')) r USING (invoice_id) UNION ALL SELECT 'replica-west' AS node, 'is_credit_note' AS column_name, count(*) FILTER (WHERE p.is_credit_note IS DISTINCT FROM r.is_credit_note) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west')) r USING (invoice_id) UNION ALL SELECT 'replica-west' AS node, 'credit_note_reason' AS column_name, count(*) FILTER (WHERE p.credit_note_reason IS DISTINCT FROM r.credit_note_reason) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west')) r USING (invoice_id) UNION ALL SELECT 'replica-west' AS node, 'comments' AS column_name, count(*) FILTER (WHERE p.comments IS DISTINCT FROM r.comments) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west')) r USING (invoice_id) UNION ALL SELECT 'replica-west' AS node, 'delivery_instructions' AS column_name, count(*) FILTER (WHERE p.delivery_instructions IS DISTINCT FROM r.delivery_instructions) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west')) r USING (invoice_id) UNION ALL SELECT 'replica-west' AS node, 'internal_comments' AS column_name, count(*) FILTER (WHERE p.internal_comments IS DISTINCT FROM r.internal_comments) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west')) r USING (invoice_id) UNION ALL SELECT 'replica-west' AS node, 'total_dry_items' AS column_name, count(*) FILTER (WHERE p.total_dry_items IS DISTINCT FROM r.total_dry_items) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west')) r USING (invoice_id) UNION ALL SELECT 'replica-west' AS node, 'total_chiller_items' AS column_name, count(*) FILTER (WHERE p.total_chiller_items IS DISTINCT FROM r.total_chiller_items) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west')) r USING (invoice_id) UNION ALL SELECT 'replica-west' AS node, 'delivery_run' AS column_name, count(*) FILTER (WHERE p.delivery_run IS DISTINCT FROM r.delivery_run) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west')) r USING (invoice_id) UNION ALL SELECT 'replica-west' AS node, 'run_position' AS column_name, count(*) FILTER (WHERE p.run_position IS DISTINCT FROM r.run_position) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west')) r USING (invoice_id) UNION ALL SELECT 'replica-west' AS node, 'returned_delivery_data' AS column_name, count(*) FILTER (WHERE p.returned_delivery_data IS DISTINCT FROM r.returned_delivery_data) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west')) r USING (invoice_id) UNION ALL SELECT 'replica-west' AS node, 'last_edited_by' AS column_name, count(*) FILTER (WHERE p.last_edited_by IS DISTINCT FROM r.last_edited_by) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west')) r USING (invoice_id) UNION ALL SELECT 'replica-west' AS node, 'last_edited_when' AS column_name, count(*) FILTER (WHERE p.last_edited_when IS DISTINCT FROM r.last_edited_when) AS differing
            FROM invoices p JOIN (SELECT DISTINCT * FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west')) r USING (invoice_id)
