-- One row per subscriber and covered message, with the message's distinct rows.
WITH msg AS (SELECT _table, _pub, _seq, count(*) AS rows FROM (SELECT DISTINCT * FROM invoice_changes) GROUP BY ALL
                 UNION ALL SELECT _table, _pub, _seq, count(*) FROM (SELECT DISTINCT * FROM order_changes) GROUP BY ALL)
        SELECT DISTINCT s.subscriber_id, m._table, m._pub, m._seq, m.rows FROM msg m JOIN subscriptions s
        ON s.delivery = 'service' AND (s.publisher_id IS NULL OR s.publisher_id = m._pub)
           AND (s.object_name IS NULL OR s.object_name = m._table)
