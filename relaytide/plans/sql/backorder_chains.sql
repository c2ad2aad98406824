-- Last order, length, dangling and cycle flags of each backorder chain.
WITH RECURSIVE o AS (SELECT order_id, backorder_order_id FROM sales_orders),
hop AS (SELECT a.order_id, b.order_id AS nxt FROM o a LEFT JOIN o b ON a.backorder_order_id = b.order_id),
walk(start, cur, len, path, stop) AS (
  SELECT order_id, order_id, 0, [order_id], false FROM o
  UNION ALL
  SELECT w.start, h.nxt, w.len + 1, list_append(w.path, h.nxt), list_contains(w.path, h.nxt)
  FROM walk w JOIN hop h ON h.order_id = w.cur WHERE h.nxt IS NOT NULL AND NOT w.stop),
last AS (SELECT start, arg_max(cur, len) AS cur, max(len) AS len, bool_or(stop) AS cycle FROM walk GROUP BY start)
SELECT l.start AS order_id, CASE WHEN NOT l.cycle THEN l.cur END AS chain_end,
       CASE WHEN NOT l.cycle THEN l.len END::INTEGER AS chain_length,
       NOT l.cycle AND o.backorder_order_id IS NOT NULL AS dangling, l.cycle AS cycle
FROM last l JOIN o ON o.order_id = l.cur
