-- The ten invoices with the most distinct change rows and their share.
WITH c AS (SELECT invoice_id, count(*) AS changes FROM (SELECT DISTINCT * FROM invoice_changes)
          WHERE invoice_id IS NOT NULL GROUP BY invoice_id)
        SELECT (row_number() OVER (ORDER BY changes DESC, invoice_id))::INTEGER AS rank, invoice_id, changes,
          changes / (SELECT sum(changes) FROM c) AS share FROM c ORDER BY changes DESC, invoice_id LIMIT 10
