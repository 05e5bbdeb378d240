-- DuckDB counts edits in bytes, so each of up to 127 different characters is first mapped to one byte.
WITH names AS MATERIALIZED (
    SELECT manufacturer_key AS name, count(*) AS payments, list(DISTINCT manufacturer_id) AS ids
    FROM {{described_payments}}
    WHERE manufacturer_key IS NOT NULL
    GROUP BY ALL
),
alphabet AS (
    SELECT string_agg(letter, '' ORDER BY code) AS letters, string_agg(chr(code::INTEGER), '' ORDER BY code) AS codes
    FROM (
        SELECT letter, row_number() OVER (ORDER BY letter) AS code
        FROM (SELECT DISTINCT unnest(regexp_extract_all(name, '(?s).')) AS letter FROM names)
    )
),
coded AS MATERIALIZED (SELECT names.*, translate(name, letters, codes) AS bytes FROM names, alphabet)
SELECT
    a.name AS name_a,
    b.name AS name_b,
    levenshtein(a.bytes, b.bytes)::INTEGER AS distance,
    a.payments AS payments_a,
    b.payments AS payments_b,
    list_has_any(a.ids, b.ids) AS shares_id
FROM coded a JOIN coded b ON a.name < b.name
WHERE abs(length(a.name) - length(b.name)) <= 2 AND distance <= 2
