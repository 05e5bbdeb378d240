SELECT check_no, payment_id, check_type, severity, failed_columns, amount_usd, _ingest_run_id, _ingest_source_file
FROM {{silver_payments}}, LATERAL (
    VALUES
        (
            2, 'not_null', 'error',
            concat_ws(
                ',',
                if(payment_id IS NULL, 'payment_id', NULL),
                if(recipient_key IS NULL, 'recipient_key', NULL),
                if(manufacturer_name_norm IS NULL, 'manufacturer_name_norm', NULL)
            )
        ),
        (3, 'non_negative', 'warn', if(amount_usd < 0, 'amount_usd', '')),
        (4, 'accepted_values', 'error', if(payment_category NOT IN ('GENERAL', 'RESEARCH'), 'payment_category', '')),
        (5, 'not_null', 'warn', if(payment_date IS NULL, 'payment_date', ''))
) AS checks (check_no, check_type, severity, failed_columns)
WHERE failed_columns <> ''
