-- Every version of every invoice with its validity range.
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
h AS (SELECT invoice_id, _op, _seq,
        sum(CASE WHEN _op <> 'D' THEN 1 ELSE 0 END) OVER w AS version,
        lead(_seq) OVER (PARTITION BY invoice_id ORDER BY ord) AS valid_to_seq,
        last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'customer_id'))) THEN {'v': customer_id} END IGNORE NULLS) OVER w AS customer_id,
        last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'bill_to_customer_id'))) THEN {'v': bill_to_customer_id} END IGNORE NULLS) OVER w AS bill_to_customer_id,
        last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'order_id'))) THEN {'v': order_id} END IGNORE NULLS) OVER w AS order_id,
        last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'delivery_method_id'))) THEN {'v': delivery_method_id} END IGNORE NULLS) OVER w AS delivery_method_id,
        last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'contact_person_id'))) THEN {'v': contact_person_id} END IGNORE NULLS) OVER w AS contact_person_id,
        last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'accounts_person_id'))) THEN {'v': accounts_person_id} END IGNORE NULLS) OVER w AS accounts_person_id,
        last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'salesperson_person_id'))) THEN {'v': salesperson_person_id} END IGNORE NULLS) OVER w AS salesperson_person_id,
        last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'packed_by_person_id'))) THEN {'v': packed_by_person_id} END IGNORE NULLS) OVER w AS packed_by_person_id,
        last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'invoice_date'))) THEN {'v': invoice_date} END IGNORE NULLS) OVER w AS invoice_date,
        last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'customer_purchase_order_number'))) THEN {'v': customer_purchase_order_number} END IGNORE NULLS) OVER w AS customer_purchase_order_number,
        last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'is_credit_note'))) THEN {'v': is_credit_note} END IGNORE NULLS) OVER w AS is_credit_note,
        last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'credit_note_reason'))) THEN {'v': credit_note_reason} END IGNORE NULLS) OVER w AS credit_note_reason,
        last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'comments'))) THEN {'v': comments} END IGNORE NULLS) OVER w AS comments,
        last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'delivery_instructions'))) THEN {'v': delivery_instructions} END IGNORE NULLS) OVER w AS delivery_instructions,
        last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'internal_comments'))) THEN {'v': internal_comments} END IGNORE NULLS) OVER w AS internal_comments,
        last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'total_dry_items'))) THEN {'v': total_dry_items} END IGNORE NULLS) OVER w AS total_dry_items,
        last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'total_chiller_items'))) THEN {'v': total_chiller_items} END IGNORE NULLS) OVER w AS total_chiller_items,
        last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'delivery_run'))) THEN {'v': delivery_run} END IGNORE NULLS) OVER w AS delivery_run,
        last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'run_position'))) THEN {'v': run_position} END IGNORE NULLS) OVER w AS run_position,
        last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'returned_delivery_data'))) THEN {'v': returned_delivery_data} END IGNORE NULLS) OVER w AS returned_delivery_data,
        last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'last_edited_by'))) THEN {'v': last_edited_by} END IGNORE NULLS) OVER w AS last_edited_by,
        last_value(CASE WHEN (_op = 'I' OR (_op = 'U' AND list_contains(_updated, 'last_edited_when'))) THEN {'v': last_edited_when} END IGNORE NULLS) OVER w AS last_edited_when
      FROM a WINDOW w AS (PARTITION BY invoice_id ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT invoice_id, version::INTEGER AS version, _seq AS valid_from_seq, valid_to_seq, valid_to_seq IS NULL AS is_current, customer_id.v AS customer_id, bill_to_customer_id.v AS bill_to_customer_id, order_id.v AS order_id, delivery_method_id.v AS delivery_method_id, contact_person_id.v AS contact_person_id, accounts_person_id.v AS accounts_person_id, salesperson_person_id.v AS salesperson_person_id, packed_by_person_id.v AS packed_by_person_id, invoice_date.v AS invoice_date, customer_purchase_order_number.v AS customer_purchase_order_number, is_credit_note.v AS is_credit_note, credit_note_reason.v AS credit_note_reason, comments.v AS comments, delivery_instructions.v AS delivery_instructions, internal_comments.v AS internal_comments, total_dry_items.v AS total_dry_items, total_chiller_items.v AS total_chiller_items, delivery_run.v AS delivery_run, run_position.v AS run_position, returned_delivery_data.v AS returned_delivery_data, last_edited_by.v AS last_edited_by, last_edited_when.v AS last_edited_when FROM h WHERE _op <> 'D'
