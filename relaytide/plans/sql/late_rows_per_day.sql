-- Rows received over an hour after commit, per table and commit day.
WITH r AS (SELECT DISTINCT * FROM invoice_changes), s AS (SELECT DISTINCT * FROM order_changes),
        u AS (SELECT _table, _committed, _received FROM r UNION ALL SELECT _table, _committed, _received FROM s),
        d AS (SELECT _table, CAST(_committed AS DATE) AS day, epoch_us(_received) - epoch_us(_committed) AS us FROM u)
        SELECT _table, day, count(*) AS late_rows, (max(us) // 1000000)::BIGINT AS max_delay_seconds
        FROM d WHERE us > 3600000000 GROUP BY _table, day
