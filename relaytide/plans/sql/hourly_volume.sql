-- Distinct messages and rows per commit hour and operation.
WITH d AS (SELECT DISTINCT * FROM invoice_changes)
        SELECT date_trunc('hour', _committed) AS window_start, _op, count(DISTINCT (_pub, _seq)) AS messages,
               count(*) AS rows FROM d GROUP BY ALL
