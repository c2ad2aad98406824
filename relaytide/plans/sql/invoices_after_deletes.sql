-- Invoices after only the valid delete messages.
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

ev0 AS (SELECT invoice_id, 'I' AS _op, 0 AS src, NULL::BIGINT AS _seq, '' AS _pub, NULL::VARCHAR[] AS _updated, customer_id, bill_to_customer_id, order_id, delivery_method_id, contact_person_id, accounts_person_id, salesperson_person_id, packed_by_person_id, invoice_date, customer_purchase_order_number, is_credit_note, credit_note_reason, comments, delivery_instructions, internal_comments, total_dry_items, total_chiller_items, delivery_run, run_position, returned_delivery_data, last_edited_by, last_edited_when FROM invoices
        UNION ALL SELECT invoice_id, _op, 1, _seq, _pub, _updated, customer_id, bill_to_customer_id, order_id, delivery_method_id, contact_person_id, accounts_person_id, salesperson_person_id, packed_by_person_id, invoice_date, customer_purchase_order_number, is_credit_note, credit_note_reason, comments, delivery_instructions, internal_comments, total_dry_items, total_chiller_items, delivery_run, run_position, returned_delivery_data, last_edited_by, last_edited_when FROM valid WHERE _op = 'D'),
e AS (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY src, _seq, _pub) AS ord FROM ev0),
ld AS (SELECT invoice_id, coalesce(max(ord) FILTER (WHERE _op = 'D'), 0) AS last_d FROM e GROUP BY invoice_id),
b AS (SELECT e.invoice_id, min(e.ord) AS born FROM e JOIN ld USING (invoice_id) WHERE e._op = 'I' AND e.ord > ld.last_d GROUP BY e.invoice_id),
final AS (SELECT e.invoice_id,
  arg_max({'v': e.customer_id}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'customer_id') AND e.ord > b.born)).v AS customer_id,
  arg_max({'v': e.bill_to_customer_id}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'bill_to_customer_id') AND e.ord > b.born)).v AS bill_to_customer_id,
  arg_max({'v': e.order_id}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'order_id') AND e.ord > b.born)).v AS order_id,
  arg_max({'v': e.delivery_method_id}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'delivery_method_id') AND e.ord > b.born)).v AS delivery_method_id,
  arg_max({'v': e.contact_person_id}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'contact_person_id') AND e.ord > b.born)).v AS contact_person_id,
  arg_max({'v': e.accounts_person_id}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'accounts_person_id') AND e.ord > b.born)).v AS accounts_person_id,
  arg_max({'v': e.salesperson_person_id}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'salesperson_person_id') AND e.ord > b.born)).v AS salesperson_person_id,
  arg_max({'v': e.packed_by_person_id}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'packed_by_person_id') AND e.ord > b.born)).v AS packed_by_person_id,
  arg_max({'v': e.invoice_date}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'invoice_date') AND e.ord > b.born)).v AS invoice_date,
  arg_max({'v': e.customer_purchase_order_number}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'customer_purchase_order_number') AND e.ord > b.born)).v AS customer_purchase_order_number,
  arg_max({'v': e.is_credit_note}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'is_credit_note') AND e.ord > b.born)).v AS is_credit_note,
  arg_max({'v': e.credit_note_reason}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'credit_note_reason') AND e.ord > b.born)).v AS credit_note_reason,
  arg_max({'v': e.comments}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'comments') AND e.ord > b.born)).v AS comments,
  arg_max({'v': e.delivery_instructions}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'delivery_instructions') AND e.ord > b.born)).v AS delivery_instructions,
  arg_max({'v': e.internal_comments}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'internal_comments') AND e.ord > b.born)).v AS internal_comments,
  arg_max({'v': e.total_dry_items}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'total_dry_items') AND e.ord > b.born)).v AS total_dry_items,
  arg_max({'v': e.total_chiller_items}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'total_chiller_items') AND e.ord > b.born)).v AS total_chiller_items,
  arg_max({'v': e.delivery_run}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'delivery_run') AND e.ord > b.born)).v AS delivery_run,
  arg_max({'v': e.run_position}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'run_position') AND e.ord > b.born)).v AS run_position,
  arg_max({'v': e.returned_delivery_data}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'returned_delivery_data') AND e.ord > b.born)).v AS returned_delivery_data,
  arg_max({'v': e.last_edited_by}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'last_edited_by') AND e.ord > b.born)).v AS last_edited_by,
  arg_max({'v': e.last_edited_when}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'last_edited_when') AND e.ord > b.born)).v AS last_edited_when
FROM e JOIN b USING (invoice_id) GROUP BY e.invoice_id)
SELECT invoice_id, customer_id, bill_to_customer_id, order_id, delivery_method_id, contact_person_id, accounts_person_id, salesperson_person_id, packed_by_person_id, invoice_date, customer_purchase_order_number, is_credit_note, credit_note_reason, comments, delivery_instructions, internal_comments, total_dry_items, total_chiller_items, delivery_run, run_position, returned_delivery_data, last_edited_by, last_edited_when FROM final
