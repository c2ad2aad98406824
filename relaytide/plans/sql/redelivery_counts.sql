-- Stored, distinct and repeated rows of both logs and the queue.
SELECT source_table, rows, distinct_rows, rows - distinct_rows AS repeated FROM (SELECT 'invoice_changes' AS source_table, (SELECT count(*) FROM invoice_changes) AS rows,
          (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_changes)) AS distinct_rows, 0 AS repeated
        UNION ALL SELECT 'order_changes', (SELECT count(*) FROM order_changes),
          (SELECT count(*) FROM (SELECT DISTINCT * FROM order_changes)), 0
        UNION ALL SELECT 'queue_messages', (SELECT count(*) FROM queue_messages),
          (SELECT count(*) FROM (SELECT DISTINCT * FROM queue_messages)), 0)
