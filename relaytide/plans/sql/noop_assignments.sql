-- Applied update assignments per column and those that changed nothing.
WITH 
d AS (SELECT DISTINCT * FROM invoice_changes),
f AS (SELECT _pub, _seq, invoice_id, coalesce(_ver, -1) <> 1 AS bv, _op NOT IN ('I','U','D') AS bo,
             invoice_id IS NULL AS nk, (coalesce(list_contains(_updated, 'customer_purchase_order_number') AND length(customer_purchase_order_number) > 20, false) OR coalesce(list_contains(_updated, 'delivery_run') AND length(delivery_run) > 5, false) OR coalesce(list_contains(_updated, 'run_position') AND length(run_position) > 5, false)) AS tl FROM d),
kk AS (SELECT _pub, _seq, invoice_id, count(*) AS n, bool_or(bv) bv, bool_or(bo) bo, bool_or(nk) nk, bool_or(tl) tl
       FROM f GROUP BY ALL),
m AS (SELECT _pub, _seq, sum(n)::BIGINT AS rows, bool_or(bv) bv, bool_or(bo) bo, bool_or(nk) nk, bool_or(tl) tl,
             bool_or(n > 1 AND NOT nk) dk FROM kk GROUP BY _pub, _seq),
v AS (SELECT *, CASE WHEN bv THEN 'unsupported_version' WHEN bo THEN 'unknown_operation'
                     WHEN nk THEN 'null_key' WHEN tl THEN 'too_long' WHEN dk THEN 'duplicate_key' END AS reason
      FROM m),
valid AS (SELECT d.* FROM d JOIN v USING (_pub, _seq) WHERE v.reason IS NULL),
ev AS (SELECT invoice_id, 'I' AS _op, 0 AS src, NULL::BIGINT AS _seq, '' AS _pub, ['customer_id', 'bill_to_customer_id', 'order_id', 'delivery_method_id', 'contact_person_id', 'accounts_person_id', 'salesperson_person_id', 'packed_by_person_id', 'invoice_date', 'customer_purchase_order_number', 'is_credit_note', 'credit_note_reason', 'comments', 'delivery_instructions', 'internal_comments', 'total_dry_items', 'total_chiller_items', 'delivery_run', 'run_position', 'returned_delivery_data', 'last_edited_by', 'last_edited_when'] AS _updated, customer_id, bill_to_customer_id, order_id, delivery_method_id, contact_person_id, accounts_person_id, salesperson_person_id, packed_by_person_id, invoice_date, customer_purchase_order_number, is_credit_note, credit_note_reason, comments, delivery_instructions, internal_comments, total_dry_items, total_chiller_items, delivery_run, run_position, returned_delivery_data, last_edited_by, last_edited_when FROM invoices
       UNION ALL SELECT invoice_id, _op, 1, _seq, _pub, _updated, customer_id, bill_to_customer_id, order_id, delivery_method_id, contact_person_id, accounts_person_id, salesperson_person_id, packed_by_person_id, invoice_date, customer_purchase_order_number, is_credit_note, credit_note_reason, comments, delivery_instructions, internal_comments, total_dry_items, total_chiller_items, delivery_run, run_position, returned_delivery_data, last_edited_by, last_edited_when FROM valid),
e AS (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY src, _seq, _pub) AS ord FROM ev),
p AS (SELECT *, max(CASE WHEN _op = 'I' THEN ord END) OVER wp AS pi, max(CASE WHEN _op = 'D' THEN ord END) OVER wp AS pd
      FROM e WINDOW wp AS (PARTITION BY invoice_id ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
a AS (SELECT * FROM p WHERE (_op = 'I' AND NOT coalesce(pi > coalesce(pd, 0), false))
                         OR (_op IN ('U', 'D') AND coalesce(pi > coalesce(pd, 0), false))),
n AS (SELECT _op = 'U' AND list_contains(_updated, 'customer_id') AS a_customer_id,
        _op = 'U' AND list_contains(_updated, 'customer_id') AND customer_id IS NOT DISTINCT FROM
          (last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'customer_id'))) THEN {'v': customer_id} END IGNORE NULLS) OVER wp).v AS u_customer_id,
        _op = 'U' AND list_contains(_updated, 'bill_to_customer_id') AS a_bill_to_customer_id,
        _op = 'U' AND list_contains(_updated, 'bill_to_customer_id') AND bill_to_customer_id IS NOT DISTINCT FROM
          (last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'bill_to_customer_id'))) THEN {'v': bill_to_customer_id} END IGNORE NULLS) OVER wp).v AS u_bill_to_customer_id,
        _op = 'U' AND list_contains(_updated, 'order_id') AS a_order_id,
        _op = 'U' AND list_contains(_updated, 'order_id') AND order_id IS NOT DISTINCT FROM
          (last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'order_id'))) THEN {'v': order_id} END IGNORE NULLS) OVER wp).v AS u_order_id,
        _op = 'U' AND list_contains(_updated, 'delivery_method_id') AS a_delivery_method_id,
        _op = 'U' AND list_contains(_updated, 'delivery_method_id') AND delivery_method_id IS NOT DISTINCT FROM
          (last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'delivery_method_id'))) THEN {'v': delivery_method_id} END IGNORE NULLS) OVER wp).v AS u_delivery_method_id,
        _op = 'U' AND list_contains(_updated, 'contact_person_id') AS a_contact_person_id,
        _op = 'U' AND list_contains(_updated, 'contact_person_id') AND contact_person_id IS NOT DISTINCT FROM
          (last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'contact_person_id'))) THEN {'v': contact_person_id} END IGNORE NULLS) OVER wp).v AS u_contact_person_id,
        _op = 'U' AND list_contains(_updated, 'accounts_person_id') AS a_accounts_person_id,
        _op = 'U' AND list_contains(_updated, 'accounts_person_id') AND accounts_person_id IS NOT DISTINCT FROM
          (last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'accounts_person_id'))) THEN {'v': accounts_person_id} END IGNORE NULLS) OVER wp).v AS u_accounts_person_id,
        _op = 'U' AND list_contains(_updated, 'salesperson_person_id') AS a_salesperson_person_id,
        _op = 'U' AND list_contains(_updated, 'salesperson_person_id') AND salesperson_person_id IS NOT DISTINCT FROM
          (last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'salesperson_person_id'))) THEN {'v': salesperson_person_id} END IGNORE NULLS) OVER wp).v AS u_salesperson_person_id,
        _op = 'U' AND list_contains(_updated, 'packed_by_person_id') AS a_packed_by_person_id,
        _op = 'U' AND list_contains(_updated, 'packed_by_person_id') AND packed_by_person_id IS NOT DISTINCT FROM
          (last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'packed_by_person_id'))) THEN {'v': packed_by_person_id} END IGNORE NULLS) OVER wp).v AS u_packed_by_person_id,
        _op = 'U' AND list_contains(_updated, 'invoice_date') AS a_invoice_date,
        _op = 'U' AND list_contains(_updated, 'invoice_date') AND invoice_date IS NOT DISTINCT FROM
          (last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'invoice_date'))) THEN {'v': invoice_date} END IGNORE NULLS) OVER wp).v AS u_invoice_date,
        _op = 'U' AND list_contains(_updated, 'customer_purchase_order_number') AS a_customer_purchase_order_number,
        _op = 'U' AND list_contains(_updated, 'customer_purchase_order_number') AND customer_purchase_order_number IS NOT DISTINCT FROM
          (last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'customer_purchase_order_number'))) THEN {'v': customer_purchase_order_number} END IGNORE NULLS) OVER wp).v AS u_customer_purchase_order_number,
        _op = 'U' AND list_contains(_updated, 'is_credit_note') AS a_is_credit_note,
        _op = 'U' AND list_contains(_updated, 'is_credit_note') AND is_credit_note IS NOT DISTINCT FROM
          (last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'is_credit_note'))) THEN {'v': is_credit_note} END IGNORE NULLS) OVER wp).v AS u_is_credit_note,
        _op = 'U' AND list_contains(_updated, 'credit_note_reason') AS a_credit_note_reason,
        _op = 'U' AND list_contains(_updated, 'credit_note_reason') AND credit_note_reason IS NOT DISTINCT FROM
          (last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'credit_note_reason'))) THEN {'v': credit_note_reason} END IGNORE NULLS) OVER wp).v AS u_credit_note_reason,
        _op = 'U' AND list_contains(_updated, 'comments') AS a_comments,
        _op = 'U' AND list_contains(_updated, 'comments') AND comments IS NOT DISTINCT FROM
          (last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'comments'))) THEN {'v': comments} END IGNORE NULLS) OVER wp).v AS u_comments,
        _op = 'U' AND list_contains(_updated, 'delivery_instructions') AS a_delivery_instructions,
        _op = 'U' AND list_contains(_updated, 'delivery_instructions') AND delivery_instructions IS NOT DISTINCT FROM
          (last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'delivery_instructions'))) THEN {'v': delivery_instructions} END IGNORE NULLS) OVER wp).v AS u_delivery_instructions,
        _op = 'U' AND list_contains(_updated, 'internal_comments') AS a_internal_comments,
        _op = 'U' AND list_contains(_updated, 'internal_comments') AND internal_comments IS NOT DISTINCT FROM
          (last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'internal_comments'))) THEN {'v': internal_comments} END IGNORE NULLS) OVER wp).v AS u_internal_comments,
        _op = 'U' AND list_contains(_updated, 'total_dry_items') AS a_total_dry_items,
        _op = 'U' AND list_contains(_updated, 'total_dry_items') AND total_dry_items IS NOT DISTINCT FROM
          (last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'total_dry_items'))) THEN {'v': total_dry_items} END IGNORE NULLS) OVER wp).v AS u_total_dry_items,
        _op = 'U' AND list_contains(_updated, 'total_chiller_items') AS a_total_chiller_items,
        _op = 'U' AND list_contains(_updated, 'total_chiller_items') AND total_chiller_items IS NOT DISTINCT FROM
          (last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'total_chiller_items'))) THEN {'v': total_chiller_items} END IGNORE NULLS) OVER wp).v AS u_total_chiller_items,
        _op = 'U' AND list_contains(_updated, 'delivery_run') AS a_delivery_run,
        _op = 'U' AND list_contains(_updated, 'delivery_run') AND delivery_run IS NOT DISTINCT FROM
          (last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'delivery_run'))) THEN {'v': delivery_run} END IGNORE NULLS) OVER wp).v AS u_delivery_run,
        _op = 'U' AND list_contains(_updated, 'run_position') AS a_run_position,
        _op = 'U' AND list_contains(_updated, 'run_position') AND run_position IS NOT DISTINCT FROM
          (last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'run_position'))) THEN {'v': run_position} END IGNORE NULLS) OVER wp).v AS u_run_position,
        _op = 'U' AND list_contains(_updated, 'returned_delivery_data') AS a_returned_delivery_data,
        _op = 'U' AND list_contains(_updated, 'returned_delivery_data') AND returned_delivery_data IS NOT DISTINCT FROM
          (last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'returned_delivery_data'))) THEN {'v': returned_delivery_data} END IGNORE NULLS) OVER wp).v AS u_returned_delivery_data,
        _op = 'U' AND list_contains(_updated, 'last_edited_by') AS a_last_edited_by,
        _op = 'U' AND list_contains(_updated, 'last_edited_by') AND last_edited_by IS NOT DISTINCT FROM
          (last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'last_edited_by'))) THEN {'v': last_edited_by} END IGNORE NULLS) OVER wp).v AS u_last_edited_by,
        _op = 'U' AND list_contains(_updated, 'last_edited_when') AS a_last_edited_when,
        _op = 'U' AND list_contains(_updated, 'last_edited_when') AND last_edited_when IS NOT DISTINCT FROM
          (last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'last_edited_when'))) THEN {'v': last_edited_when} END IGNORE NULLS) OVER wp).v AS u_last_edited_when
      FROM a WINDOW wp AS (PARTITION BY invoice_id ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE a_customer_id) AS assignments, count(*) FILTER (WHERE u_customer_id) AS unchanged FROM n UNION ALL SELECT 'bill_to_customer_id' AS column_name, count(*) FILTER (WHERE a_bill_to_customer_id) AS assignments, count(*) FILTER (WHERE u_bill_to_customer_id) AS unchanged FROM n UNION ALL SELECT 'order_id' AS column_name, count(*) FILTER (WHERE a_order_id) AS assignments, count(*) FILTER (WHERE u_order_id) AS unchanged FROM n UNION ALL SELECT 'delivery_method_id' AS column_name, count(*) FILTER (WHERE a_delivery_method_id) AS assignments, count(*) FILTER (WHERE u_delivery_method_id) AS unchanged FROM n UNION ALL SELECT 'contact_person_id' AS column_name, count(*) FILTER (WHERE a_contact_person_id) AS assignments, count(*) FILTER (WHERE u_contact_person_id) AS unchanged FROM n UNION ALL SELECT 'accounts_person_id' AS column_name, count(*) FILTER (WHERE a_accounts_person_id) AS assignments, count(*) FILTER (WHERE u_accounts_person_id) AS unchanged FROM n UNION ALL SELECT 'salesperson_person_id' AS column_name, count(*) FILTER (WHERE a_salesperson_person_id) AS assignments, count(*) FILTER (WHERE u_salesperson_person_id) AS unchanged FROM n UNION ALL SELECT 'packed_by_person_id' AS column_name, count(*) FILTER (WHERE a_packed_by_person_id) AS assignments, count(*) FILTER (WHERE u_packed_by_person_id) AS unchanged FROM n UNION ALL SELECT 'invoice_date' AS column_name, count(*) FILTER (WHERE a_invoice_date) AS assignments, count(*) FILTER (WHERE u_invoice_date) AS unchanged FROM n UNION ALL SELECT 'customer_purchase_order_number' AS column_name, count(*) FILTER (WHERE a_customer_purchase_order_number) AS assignments, count(*) FILTER (WHERE u_customer_purchase_order_number) AS unchanged FROM n UNION ALL SELECT 'is_credit_note' AS column_name, count(*) FILTER (WHERE a_is_credit_note) AS assignments, count(*) FILTER (WHERE u_is_credit_note) AS unchanged FROM n UNION ALL SELECT 'credit_note_reason' AS column_name, count(*) FILTER (WHERE a_credit_note_reason) AS assignments, count(*) FILTER (WHERE u_credit_note_reason) AS unchanged FROM n UNION ALL SELECT 'comments' AS column_name, count(*) FILTER (WHERE a_comments) AS assignments, count(*) FILTER (WHERE u_comments) AS unchanged FROM n UNION ALL SELECT 'delivery_instructions' AS column_name, count(*) FILTER (WHERE a_delivery_instructions) AS assignments, count(*) FILTER (WHERE u_delivery_instructions) AS unchanged FROM n UNION ALL SELECT 'internal_comments' AS column_name, count(*) FILTER (WHERE a_internal_comments) AS assignments, count(*) FILTER (WHERE u_internal_comments) AS unchanged FROM n UNION ALL SELECT 'total_dry_items' AS column_name, count(*) FILTER (WHERE a_total_dry_items) AS assignments, count(*) FILTER (WHERE u_total_dry_items) AS unchanged FROM n UNION ALL SELECT 'total_chiller_items' AS column_name, count(*) FILTER (WHERE a_total_chiller_items) AS assignments, count(*) FILTER (WHERE u_total_chiller_items) AS unchanged FROM n UNION ALL SELECT 'delivery_run' AS column_name, count(*) FILTER (WHERE a_delivery_run) AS assignments, count(*) FILTER (WHERE u_delivery_run) AS unchanged FROM n UNION ALL SELECT 'run_position' AS column_name, count(*) FILTER (WHERE a_run_position) AS assignments, count(*) FILTER (WHERE u_run_position) AS unchanged FROM n UNION ALL SELECT 'returned_delivery_data' AS column_name, count(*) FILTER (WHERE a_returned_delivery_data) AS assignments, count(*) FILTER (WHERE u_returned_delivery_data) AS unchanged FROM n UNION ALL SELECT 'last_edited_by' AS column_name, count(*) FILTER (WHERE a_last_edited_by) AS assignments, count(*) FILTER (WHERE u_last_edited_by) AS unchanged FROM n UNION ALL SELECT 'last_edited_when' AS column_name, count(*) FILTER (WHERE a_last_edited_when) AS assignments, count(*) FILTER (WHERE u_last_edited_when) AS unchanged FROM n
