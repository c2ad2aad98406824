-- Distinct rows pending after the mid-log position, in batches of 1000 messages.
WITH p AS (SELECT DISTINCT * FROM invoice_changes WHERE _seq > (SELECT (min(_seq) + max(_seq)) // 2 FROM invoice_changes)),
        m AS (SELECT _seq, _pub, ((row_number() OVER (ORDER BY _seq, _pub) - 1) // 1000)::INTEGER AS batch
              FROM (SELECT DISTINCT _seq, _pub FROM p))
        SELECT m.batch, p._pub, p._seq, p._op, p.invoice_id FROM p JOIN m USING (_seq, _pub)
