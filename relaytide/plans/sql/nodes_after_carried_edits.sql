-- Invoices of every node after the publisher's update, delete and copy were carried to it.
WITH moved AS (SELECT * REPLACE (CASE WHEN total_chiller_items > 0 THEN (invoice_date + INTERVAL 1 DAY)::DATE ELSE invoice_date END AS invoice_date)
               FROM invoices),
remaining AS (SELECT * FROM moved WHERE NOT coalesce(is_credit_note, false)),
copies AS (SELECT * REPLACE (invoice_id + (SELECT max(invoice_id) - min(invoice_id) + 1 FROM invoices) AS invoice_id)
           FROM remaining WHERE delivery_method_id = 3),
kept AS (SELECT r.* REPLACE (CASE WHEN m.total_chiller_items > 0 THEN m.invoice_date ELSE r.invoice_date END AS invoice_date)
         FROM replica_invoices r LEFT JOIN moved m USING (invoice_id) WHERE NOT coalesce(m.is_credit_note, false)),
added AS (SELECT n.node, c.* FROM copies c CROSS JOIN (SELECT DISTINCT node FROM replica_invoices) n
          WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.node = n.node AND k.invoice_id = c.invoice_id)),
held AS (SELECT * FROM kept UNION ALL BY NAME SELECT * FROM added
         UNION ALL BY NAME SELECT 'publisher' AS node, * FROM remaining UNION ALL BY NAME SELECT 'publisher' AS node, * FROM copies)
SELECT node, invoice_id, customer_id, bill_to_customer_id, order_id, delivery_method_id, contact_person_id, accounts_person_id, salesperson_person_id, packed_by_person_id, invoice_date, customer_purchase_order_number, is_credit_note, credit_note_reason, comments, delivery_instructions, internal_comments, total_dry_items, total_chiller_items, delivery_run, run_position, returned_delivery_data, last_edited_by, last_edited_when FROM held
