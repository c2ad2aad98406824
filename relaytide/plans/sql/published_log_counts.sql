-- Rows and statements appended per table and publisher.
SELECT _table, _pub, count(*) AS rows, count(DISTINCT _seq) AS messages FROM invoice_changes GROUP BY ALL
        UNION ALL SELECT _table, _pub, count(*), count(DISTINCT _seq) FROM order_changes GROUP BY ALL
