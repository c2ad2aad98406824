-- One verdict per invoice change message: distinct rows, accepted, first reason.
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
      FROM m)
SELECT _pub, _seq, rows, reason IS NULL AS accepted, reason FROM v
