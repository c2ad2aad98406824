-- Values of orders that an older change left there, because it was applied after a newer one.
WITH rows AS (SELECT DISTINCT * FROM orders_log),
per_key AS (SELECT _pub, _seq, o_orderkey, count(*) > 1 OR o_orderkey IS NULL
                   OR bool_or(coalesce(_ver, -1) <> 1 OR coalesce(_op, '') NOT IN ('I', 'U', 'D')) AS bad
            FROM rows GROUP BY _pub, _seq, o_orderkey),
valid AS (SELECT rows.* FROM rows JOIN (SELECT _pub, _seq FROM per_key GROUP BY ALL HAVING NOT bool_or(bad)) USING (_pub, _seq)),
events AS (SELECT *, row_number() OVER (PARTITION BY o_orderkey ORDER BY logged, _seq, _pub) AS place FROM (
    SELECT *, true AS logged FROM valid
    UNION ALL BY NAME SELECT *, 'I' AS _op, false AS logged FROM orders)),
ends AS (SELECT o_orderkey, coalesce(max(place) FILTER (_op = 'D'), 0) AS gone FROM events GROUP BY ALL),
starts AS (SELECT o_orderkey, min(place) AS born FROM events JOIN ends USING (o_orderkey) WHERE _op = 'I' AND place > gone GROUP BY ALL),
alive AS (SELECT events.* FROM events JOIN starts USING (o_orderkey) WHERE logged AND (place = born OR (_op = 'U' AND place > born))),
assigned AS (
    SELECT o_orderkey, c.name AS column_name, _pub, _seq, _committed, place, c.value FROM (
        SELECT *, unnest([
            {'name': 'o_custkey', 'value': o_custkey::VARCHAR},
            {'name': 'o_orderstatus', 'value': o_orderstatus::VARCHAR},
            {'name': 'o_totalprice', 'value': o_totalprice::VARCHAR},
            {'name': 'o_orderdate', 'value': o_orderdate::VARCHAR},
            {'name': 'o_orderpriority', 'value': o_orderpriority::VARCHAR}]) AS c FROM alive)
    WHERE _op = 'I' OR list_contains(_updated, c.name)),
ranked AS (SELECT *, row_number() OVER (w ORDER BY place DESC) AS applied, row_number() OVER (w ORDER BY _committed DESC, place DESC) AS committed
           FROM assigned WINDOW w AS (PARTITION BY o_orderkey, column_name))
SELECT k.o_orderkey, k.column_name, k._pub AS kept_pub, k._seq AS kept_seq, n._pub AS newest_pub, n._seq AS newest_seq
FROM ranked k JOIN ranked n USING (o_orderkey, column_name)
WHERE k.applied = 1 AND n.committed = 1 AND k.value IS DISTINCT FROM n.value
