-- The tables of the star.
FROM (
    VALUES
        ('dim_recipient', 1, 'recipient_sk', NULL),
        ('dim_manufacturer', 2, 'manufacturer_sk', NULL),
        ('dim_nature', 3, 'nature_sk', NULL),
        ('dim_date', 4, 'date_sk', NULL),
        ('fact_payment', 5, NULL, 'program_year')
) AS entities (entity, build_order, key_column, partitioned_by)
