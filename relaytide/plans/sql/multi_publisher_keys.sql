-- Invoice keys changed by two or more publishers.
SELECT invoice_id, count(DISTINCT _pub)::INTEGER AS publishers, min(_seq) AS first_seq,
        max(_seq) AS last_seq FROM invoice_changes WHERE invoice_id IS NOT NULL GROUP BY invoice_id
        HAVING count(DISTINCT _pub) >= 2
