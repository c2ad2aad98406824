-- Update messages and rows naming each invoice column.
WITH n AS (SELECT unnest(['customer_id', 'bill_to_customer_id', 'order_id', 'delivery_method_id', 'contact_person_id', 'accounts_person_id', 'salesperson_person_id', 'packed_by_person_id', 'invoice_date', 'customer_purchase_order_number', 'is_credit_note', 'credit_note_reason', 'comments', 'delivery_instructions', 'internal_comments', 'total_dry_items', 'total_chiller_items', 'delivery_run', 'run_position', 'returned_delivery_data', 'last_edited_by', 'last_edited_when']) AS column_name),
        u AS (SELECT DISTINCT * FROM invoice_changes WHERE _op = 'U'),
        x AS (SELECT _pub, _seq, unnest(list_distinct(_updated)) AS column_name FROM u)
        SELECT n.column_name, count(DISTINCT CASE WHEN x._pub IS NOT NULL THEN (x._pub, x._seq) END) AS messages, count(x._pub) AS rows
        FROM n LEFT JOIN x USING (column_name) GROUP BY n.column_name
