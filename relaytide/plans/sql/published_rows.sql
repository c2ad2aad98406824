-- Change rows of the published invoice table with the shipped columns.
SELECT _pub, _seq, _table, _op, _ver, _updated, _committed, _received, invoice_id, customer_id, bill_to_customer_id, order_id, delivery_method_id, contact_person_id, accounts_person_id, salesperson_person_id, packed_by_person_id, invoice_date, customer_purchase_order_number, is_credit_note, credit_note_reason, comments, delivery_instructions, internal_comments, total_dry_items, total_chiller_items, delivery_run, run_position, returned_delivery_data, last_edited_by, last_edited_when FROM invoice_changes WHERE _table = 'Sales.Invoices' UNION ALL SELECT _pub, _seq, _table, _op, _ver, _updated, _committed, _received, NULL AS invoice_id, customer_id, NULL AS bill_to_customer_id, order_id, NULL AS delivery_method_id, contact_person_id, NULL AS accounts_person_id, salesperson_person_id, NULL AS packed_by_person_id, NULL AS invoice_date, customer_purchase_order_number, NULL AS is_credit_note, NULL AS credit_note_reason, comments, delivery_instructions, internal_comments, NULL AS total_dry_items, NULL AS total_chiller_items, NULL AS delivery_run, NULL AS run_position, NULL AS returned_delivery_data, last_edited_by, last_edited_when FROM order_changes WHERE _table = 'Sales.Invoices'
