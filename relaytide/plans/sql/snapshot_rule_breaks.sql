-- One row per broken rule per invoice of the snapshot.
SELECT invoice_id, rule FROM (SELECT invoice_id, unnest([CASE WHEN invoice_id IS NULL THEN 'invoice_id' END, CASE WHEN customer_id IS NULL THEN 'customer_id' END, CASE WHEN bill_to_customer_id IS NULL THEN 'bill_to_customer_id' END, CASE WHEN delivery_method_id IS NULL THEN 'delivery_method_id' END, CASE WHEN contact_person_id IS NULL THEN 'contact_person_id' END, CASE WHEN accounts_person_id IS NULL THEN 'accounts_person_id' END, CASE WHEN salesperson_person_id IS NULL THEN 'salesperson_person_id' END, CASE WHEN packed_by_person_id IS NULL THEN 'packed_by_person_id' END, CASE WHEN invoice_date IS NULL THEN 'invoice_date' END, CASE WHEN is_credit_note IS NULL THEN 'is_credit_note' END, CASE WHEN total_dry_items IS NULL THEN 'total_dry_items' END, CASE WHEN total_chiller_items IS NULL THEN 'total_chiller_items' END, CASE WHEN last_edited_by IS NULL THEN 'last_edited_by' END, CASE WHEN last_edited_when IS NULL THEN 'last_edited_when' END, CASE WHEN length(customer_purchase_order_number) > 20 THEN 'customer_purchase_order_number' END, CASE WHEN length(delivery_run) > 5 THEN 'delivery_run' END, CASE WHEN length(run_position) > 5 THEN 'run_position' END]) AS rule FROM invoices) WHERE rule IS NOT NULL
