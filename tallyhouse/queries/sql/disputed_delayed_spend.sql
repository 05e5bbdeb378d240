WITH meanings (flag, is_yes) AS (VALUES ('YES', true), ('Y', true), ('NO', false), ('N', false))
SELECT
    manufacturer_key,
    payment_category,
    count(*) AS payments,
    count(*) FILTER (disputed.is_yes) AS disputed_payments,
    coalesce(sum(amount_usd) FILTER (disputed.is_yes), 0) AS disputed_usd,
    count(*) FILTER (delayed.is_yes) AS delayed_payments,
    coalesce(sum(amount_usd) FILTER (delayed.is_yes), 0) AS delayed_usd,
    count(*) FILTER (NOT product.is_yes) AS no_product_payments,
    count(*) FILTER (disputed.flag || delayed.flag || product.flag IS NULL) AS unknown_flag_payments
FROM {{described_payments}}
LEFT JOIN meanings disputed ON disputed.flag = upper(trim(dispute_indicator, ' '))
LEFT JOIN meanings delayed ON delayed.flag = upper(trim(delay_in_publication, ' '))
LEFT JOIN meanings product ON product.flag = upper(trim(related_product_indicator, ' '))
GROUP BY ALL
