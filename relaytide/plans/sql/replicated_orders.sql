-- Orders after the valid messages of the order log, applied in (_seq, _pub) order.
WITH 
d AS (SELECT DISTINCT * FROM order_changes),
f AS (SELECT _pub, _seq, order_id, coalesce(_ver, -1) <> 1 AS bv, _op NOT IN ('I','U','D') AS bo,
             order_id IS NULL AS nk, (coalesce(list_contains(_updated, 'customer_purchase_order_number') AND length(customer_purchase_order_number) > 20, false)) AS tl FROM d),
kk AS (SELECT _pub, _seq, order_id, count(*) AS n, bool_or(bv) bv, bool_or(bo) bo, bool_or(nk) nk, bool_or(tl) tl
       FROM f GROUP BY ALL),
m AS (SELECT _pub, _seq, sum(n)::BIGINT AS rows, bool_or(bv) bv, bool_or(bo) bo, bool_or(nk) nk, bool_or(tl) tl,
             bool_or(n > 1 AND NOT nk) dk FROM kk GROUP BY _pub, _seq),
v AS (SELECT *, CASE WHEN bv THEN 'unsupported_version' WHEN bo THEN 'unknown_operation'
                     WHEN nk THEN 'null_key' WHEN tl THEN 'too_long' WHEN dk THEN 'duplicate_key' END AS reason
      FROM m),
valid AS (SELECT d.* FROM d JOIN v USING (_pub, _seq) WHERE v.reason IS NULL),

ev0 AS (SELECT order_id, 'I' AS _op, 0 AS src, NULL::BIGINT AS _seq, '' AS _pub, NULL::VARCHAR[] AS _updated, customer_id, salesperson_person_id, picked_by_person_id, contact_person_id, backorder_order_id, order_date, expected_delivery_date, customer_purchase_order_number, is_undersupply_backordered, comments, delivery_instructions, internal_comments, picking_completed_when, last_edited_by, last_edited_when FROM sales_orders
        UNION ALL SELECT order_id, _op, 1, _seq, _pub, _updated, customer_id, salesperson_person_id, picked_by_person_id, contact_person_id, backorder_order_id, order_date, expected_delivery_date, customer_purchase_order_number, is_undersupply_backordered, comments, delivery_instructions, internal_comments, picking_completed_when, last_edited_by, last_edited_when FROM valid WHERE true),
e AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY src, _seq, _pub) AS ord FROM ev0),
ld AS (SELECT order_id, coalesce(max(ord) FILTER (WHERE _op = 'D'), 0) AS last_d FROM e GROUP BY order_id),
b AS (SELECT e.order_id, min(e.ord) AS born FROM e JOIN ld USING (order_id) WHERE e._op = 'I' AND e.ord > ld.last_d GROUP BY e.order_id),
final AS (SELECT e.order_id,
  arg_max({'v': e.customer_id}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'customer_id') AND e.ord > b.born)).v AS customer_id,
  arg_max({'v': e.salesperson_person_id}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'salesperson_person_id') AND e.ord > b.born)).v AS salesperson_person_id,
  arg_max({'v': e.picked_by_person_id}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'picked_by_person_id') AND e.ord > b.born)).v AS picked_by_person_id,
  arg_max({'v': e.contact_person_id}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'contact_person_id') AND e.ord > b.born)).v AS contact_person_id,
  arg_max({'v': e.backorder_order_id}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'backorder_order_id') AND e.ord > b.born)).v AS backorder_order_id,
  arg_max({'v': e.order_date}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'order_date') AND e.ord > b.born)).v AS order_date,
  arg_max({'v': e.expected_delivery_date}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'expected_delivery_date') AND e.ord > b.born)).v AS expected_delivery_date,
  arg_max({'v': e.customer_purchase_order_number}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'customer_purchase_order_number') AND e.ord > b.born)).v AS customer_purchase_order_number,
  arg_max({'v': e.is_undersupply_backordered}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'is_undersupply_backordered') AND e.ord > b.born)).v AS is_undersupply_backordered,
  arg_max({'v': e.comments}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'comments') AND e.ord > b.born)).v AS comments,
  arg_max({'v': e.delivery_instructions}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'delivery_instructions') AND e.ord > b.born)).v AS delivery_instructions,
  arg_max({'v': e.internal_comments}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'internal_comments') AND e.ord > b.born)).v AS internal_comments,
  arg_max({'v': e.picking_completed_when}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'picking_completed_when') AND e.ord > b.born)).v AS picking_completed_when,
  arg_max({'v': e.last_edited_by}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'last_edited_by') AND e.ord > b.born)).v AS last_edited_by,
  arg_max({'v': e.last_edited_when}, e.ord) FILTER (WHERE e.ord = b.born OR (e._op = 'U' AND list_contains(e._updated, 'last_edited_when') AND e.ord > b.born)).v AS last_edited_when
FROM e JOIN b USING (order_id) GROUP BY e.order_id)
SELECT order_id, customer_id, salesperson_person_id, picked_by_person_id, contact_person_id, backorder_order_id, order_date, expected_delivery_date, customer_purchase_order_number, is_undersupply_backordered, comments, delivery_instructions, internal_comments, picking_completed_when, last_edited_by, last_edited_when FROM final
