-- Column ids and names of the published tables per publisher.
SELECT publisher_id, object_name, column_id, column_name FROM column_catalog
        WHERE object_name IN ('Sales.Invoices', 'Sales.Orders')
