-- The two computed invoice columns rebuilt from the delivery document.
SELECT invoice_id,
        CASE WHEN json_valid(returned_delivery_data) AND json_type(returned_delivery_data, '$.delivered_at') = 'VARCHAR'
             THEN try_cast(json_extract_string(returned_delivery_data, '$.delivered_at') AS TIMESTAMP) END AS confirmed_delivery_time,
        CASE WHEN json_valid(returned_delivery_data) AND json_type(returned_delivery_data, '$.received_by') = 'VARCHAR'
             THEN json_extract_string(returned_delivery_data, '$.received_by') END AS confirmed_received_by
        FROM invoices
