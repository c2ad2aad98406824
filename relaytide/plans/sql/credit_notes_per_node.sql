-- Credit notes per node, zero for a node without rows.
SELECT n.node, count(x.node) AS row_count
        FROM (VALUES ('publisher'), ('replica-east'), ('replica-west'), ('dr-north')) n(node)
        LEFT JOIN (SELECT 'publisher' AS node FROM invoices WHERE coalesce(is_credit_note, false)
                   UNION ALL SELECT node FROM replica_invoices WHERE coalesce(is_credit_note, false)) x USING (node)
        GROUP BY n.node
