-- One row per all-update message with a 0/1 flag per column.
SELECT _pub, _seq, max(CASE WHEN coalesce(list_contains(_updated, 'customer_id'), false) THEN 1 ELSE 0 END)::INTEGER AS customer_id, max(CASE WHEN coalesce(list_contains(_updated, 'bill_to_customer_id'), false) THEN 1 ELSE 0 END)::INTEGER AS bill_to_customer_id, max(CASE WHEN coalesce(list_contains(_updated, 'order_id'), false) THEN 1 ELSE 0 END)::INTEGER AS order_id, max(CASE WHEN coalesce(list_contains(_updated, 'delivery_method_id'), false) THEN 1 ELSE 0 END)::INTEGER AS delivery_method_id, max(CASE WHEN coalesce(list_contains(_updated, 'contact_person_id'), false) THEN 1 ELSE 0 END)::INTEGER AS contact_person_id, max(CASE WHEN coalesce(list_contains(_updated, 'accounts_person_id'), false) THEN 1 ELSE 0 END)::INTEGER AS accounts_person_id, max(CASE WHEN coalesce(list_contains(_updated, 'salesperson_person_id'), false) THEN 1 ELSE 0 END)::INTEGER AS salesperson_person_id, max(CASE WHEN coalesce(list_contains(_updated, 'packed_by_person_id'), false) THEN 1 ELSE 0 END)::INTEGER AS packed_by_person_id, max(CASE WHEN coalesce(list_contains(_updated, 'invoice_date'), false) THEN 1 ELSE 0 END)::INTEGER AS invoice_date, max(CASE WHEN coalesce(list_contains(_updated, 'customer_purchase_order_number'), false) THEN 1 ELSE 0 END)::INTEGER AS customer_purchase_order_number, max(CASE WHEN coalesce(list_contains(_updated, 'is_credit_note'), false) THEN 1 ELSE 0 END)::INTEGER AS is_credit_note, max(CASE WHEN coalesce(list_contains(_updated, 'credit_note_reason'), false) THEN 1 ELSE 0 END)::INTEGER AS credit_note_reason, max(CASE WHEN coalesce(list_contains(_updated, 'comments'), false) THEN 1 ELSE 0 END)::INTEGER AS comments, max(CASE WHEN coalesce(list_contains(_updated, 'delivery_instructions'), false) THEN 1 ELSE 0 END)::INTEGER AS delivery_instructions, max(CASE WHEN coalesce(list_contains(_updated, 'internal_comments'), false) THEN 1 ELSE 0 END)::INTEGER AS internal_comments, max(CASE WHEN coalesce(list_contains(_updated, 'total_dry_items'), false) THEN 1 ELSE 0 END)::INTEGER AS total_dry_items, max(CASE WHEN coalesce(list_contains(_updated, 'total_chiller_items'), false) THEN 1 ELSE 0 END)::INTEGER AS total_chiller_items, max(CASE WHEN coalesce(list_contains(_updated, 'delivery_run'), false) THEN 1 ELSE 0 END)::INTEGER AS delivery_run, max(CASE WHEN coalesce(list_contains(_updated, 'run_position'), false) THEN 1 ELSE 0 END)::INTEGER AS run_position, max(CASE WHEN coalesce(list_contains(_updated, 'returned_delivery_data'), false) THEN 1 ELSE 0 END)::INTEGER AS returned_delivery_data, max(CASE WHEN coalesce(list_contains(_updated, 'last_edited_by'), false) THEN 1 ELSE 0 END)::INTEGER AS last_edited_by, max(CASE WHEN coalesce(list_contains(_updated, 'last_edited_when'), false) THEN 1 ELSE 0 END)::INTEGER AS last_edited_when FROM invoice_changes GROUP BY _pub, _seq HAVING bool_and(_op = 'U')
