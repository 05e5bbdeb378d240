-- Silver with the terms that reports use.
SELECT
    *,
    manufacturer_name_norm AS manufacturer_key,
    recipient_key <> 'UNKNOWN' AS is_known,
    coalesce(
        nature_of_payment IN (
            'Consulting Fee',
            'Honoraria',
            'Compensation for services other than consulting, including serving as faculty or as a speaker at a venue other than a continuing education program',
            'Compensation for serving as faculty or as a speaker for a non-accredited and noncertified continuing education program'
        ),
        false
    ) AS is_high_scrutiny
FROM {{silver_payments}}
