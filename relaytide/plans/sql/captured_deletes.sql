-- Delete rows for invoices only on the west node.
SELECT invoice_id, _op, _updated FROM (WITH j AS (
  SELECT coalesce(a.invoice_id, b.invoice_id) AS invoice_id, list_filter([CASE WHEN a.customer_id IS DISTINCT FROM b.customer_id THEN 'customer_id' END, CASE WHEN a.bill_to_customer_id IS DISTINCT FROM b.bill_to_customer_id THEN 'bill_to_customer_id' END, CASE WHEN a.order_id IS DISTINCT FROM b.order_id THEN 'order_id' END, CASE WHEN a.delivery_method_id IS DISTINCT FROM b.delivery_method_id THEN 'delivery_method_id' END, CASE WHEN a.contact_person_id IS DISTINCT FROM b.contact_person_id THEN 'contact_person_id' END, CASE WHEN a.accounts_person_id IS DISTINCT FROM b.accounts_person_id THEN 'accounts_person_id' END, CASE WHEN a.salesperson_person_id IS DISTINCT FROM b.salesperson_person_id THEN 'salesperson_person_id' END, CASE WHEN a.packed_by_person_id IS DISTINCT FROM b.packed_by_person_id THEN 'packed_by_person_id' END, CASE WHEN a.invoice_date IS DISTINCT FROM b.invoice_date THEN 'invoice_date' END, CASE WHEN a.customer_purchase_order_number IS DISTINCT FROM b.customer_purchase_order_number THEN 'customer_purchase_order_number' END, CASE WHEN a.is_credit_note IS DISTINCT FROM b.is_credit_note THEN 'is_credit_note' END, CASE WHEN a.credit_note_reason IS DISTINCT FROM b.credit_note_reason THEN 'credit_note_reason' END, CASE WHEN a.comments IS DISTINCT FROM b.comments THEN 'comments' END, CASE WHEN a.delivery_instructions IS DISTINCT FROM b.delivery_instructions THEN 'delivery_instructions' END, CASE WHEN a.internal_comments IS DISTINCT FROM b.internal_comments THEN 'internal_comments' END, CASE WHEN a.total_dry_items IS DISTINCT FROM b.total_dry_items THEN 'total_dry_items' END, CASE WHEN a.total_chiller_items IS DISTINCT FROM b.total_chiller_items THEN 'total_chiller_items' END, CASE WHEN a.delivery_run IS DISTINCT FROM b.delivery_run THEN 'delivery_run' END, CASE WHEN a.run_position IS DISTINCT FROM b.run_position THEN 'run_position' END, CASE WHEN a.returned_delivery_data IS DISTINCT FROM b.returned_delivery_data THEN 'returned_delivery_data' END, CASE WHEN a.last_edited_by IS DISTINCT FROM b.last_edited_by THEN 'last_edited_by' END, CASE WHEN a.last_edited_when IS DISTINCT FROM b.last_edited_when THEN 'last_edited_when' END], lambda x: x IS NOT NULL) AS changed,
         CASE WHEN b.invoice_id IS NULL THEN 'I' WHEN a.invoice_id IS NULL THEN 'D' END AS side, a.customer_id AS a_customer_id, a.bill_to_customer_id AS a_bill_to_customer_id, a.order_id AS a_order_id, a.delivery_method_id AS a_delivery_method_id, a.contact_person_id AS a_contact_person_id, a.accounts_person_id AS a_accounts_person_id, a.salesperson_person_id AS a_salesperson_person_id, a.packed_by_person_id AS a_packed_by_person_id, a.invoice_date AS a_invoice_date, a.customer_purchase_order_number AS a_customer_purchase_order_number, a.is_credit_note AS a_is_credit_note, a.credit_note_reason AS a_credit_note_reason, a.comments AS a_comments, a.delivery_instructions AS a_delivery_instructions, a.internal_comments AS a_internal_comments, a.total_dry_items AS a_total_dry_items, a.total_chiller_items AS a_total_chiller_items, a.delivery_run AS a_delivery_run, a.run_position AS a_run_position, a.returned_delivery_data AS a_returned_delivery_data, a.last_edited_by AS a_last_edited_by, a.last_edited_when AS a_last_edited_when
  FROM (SELECT * EXCLUDE (node) FROM replica_invoices WHERE node = 'replica-west') b FULL OUTER JOIN (SELECT * FROM invoices) a ON a.invoice_id = b.invoice_id),
o AS (SELECT *, coalesce(side, CASE WHEN len(changed) > 0 THEN 'U' END) AS op FROM j)
SELECT invoice_id, op AS _op,
  CASE WHEN op = 'I' THEN ['customer_id', 'bill_to_customer_id', 'order_id', 'delivery_method_id', 'contact_person_id', 'accounts_person_id', 'salesperson_person_id', 'packed_by_person_id', 'invoice_date', 'customer_purchase_order_number', 'is_credit_note', 'credit_note_reason', 'comments', 'delivery_instructions', 'internal_comments', 'total_dry_items', 'total_chiller_items', 'delivery_run', 'run_position', 'returned_delivery_data', 'last_edited_by', 'last_edited_when'] WHEN op = 'D' THEN []::VARCHAR[] ELSE changed END AS _updated,
  CASE WHEN op = 'I' OR (op = 'U' AND list_contains(changed, 'customer_id')) THEN a_customer_id END AS customer_id,
  CASE WHEN op = 'I' OR (op = 'U' AND list_contains(changed, 'bill_to_customer_id')) THEN a_bill_to_customer_id END AS bill_to_customer_id,
  CASE WHEN op = 'I' OR (op = 'U' AND list_contains(changed, 'order_id')) THEN a_order_id END AS order_id,
  CASE WHEN op = 'I' OR (op = 'U' AND list_contains(changed, 'delivery_method_id')) THEN a_delivery_method_id END AS delivery_method_id,
  CASE WHEN op = 'I' OR (op = 'U' AND list_contains(changed, 'contact_person_id')) THEN a_contact_person_id END AS contact_person_id,
  CASE WHEN op = 'I' OR (op = 'U' AND list_contains(changed, 'accounts_person_id')) THEN a_accounts_person_id END AS accounts_person_id,
  CASE WHEN op = 'I' OR (op = 'U' AND list_contains(changed, 'salesperson_person_id')) THEN a_salesperson_person_id END AS salesperson_person_id,
  CASE WHEN op = 'I' OR (op = 'U' AND list_contains(changed, 'packed_by_person_id')) THEN a_packed_by_person_id END AS packed_by_person_id,
  CASE WHEN op = 'I' OR (op = 'U' AND list_contains(changed, 'invoice_date')) THEN a_invoice_date END AS invoice_date,
  CASE WHEN op = 'I' OR (op = 'U' AND list_contains(changed, 'customer_purchase_order_number')) THEN a_customer_purchase_order_number END AS customer_purchase_order_number,
  CASE WHEN op = 'I' OR (op = 'U' AND list_contains(changed, 'is_credit_note')) THEN a_is_credit_note END AS is_credit_note,
  CASE WHEN op = 'I' OR (op = 'U' AND list_contains(changed, 'credit_note_reason')) THEN a_credit_note_reason END AS credit_note_reason,
  CASE WHEN op = 'I' OR (op = 'U' AND list_contains(changed, 'comments')) THEN a_comments END AS comments,
  CASE WHEN op = 'I' OR (op = 'U' AND list_contains(changed, 'delivery_instructions')) THEN a_delivery_instructions END AS delivery_instructions,
  CASE WHEN op = 'I' OR (op = 'U' AND list_contains(changed, 'internal_comments')) THEN a_internal_comments END AS internal_comments,
  CASE WHEN op = 'I' OR (op = 'U' AND list_contains(changed, 'total_dry_items')) THEN a_total_dry_items END AS total_dry_items,
  CASE WHEN op = 'I' OR (op = 'U' AND list_contains(changed, 'total_chiller_items')) THEN a_total_chiller_items END AS total_chiller_items,
  CASE WHEN op = 'I' OR (op = 'U' AND list_contains(changed, 'delivery_run')) THEN a_delivery_run END AS delivery_run,
  CASE WHEN op = 'I' OR (op = 'U' AND list_contains(changed, 'run_position')) THEN a_run_position END AS run_position,
  CASE WHEN op = 'I' OR (op = 'U' AND list_contains(changed, 'returned_delivery_data')) THEN a_returned_delivery_data END AS returned_delivery_data,
  CASE WHEN op = 'I' OR (op = 'U' AND list_contains(changed, 'last_edited_by')) THEN a_last_edited_by END AS last_edited_by,
  CASE WHEN op = 'I' OR (op = 'U' AND list_contains(changed, 'last_edited_when')) THEN a_last_edited_when END AS last_edited_when
FROM o WHERE op IN ('D'))
