-- The enclosing query's manufacturer_name, upper-cased and with each legal suffix removed in turn.
trim(
    list_reduce(
        ['LLC', 'INC\.?', 'L\.?P\.?', 'CORP(ORATION)?', 'CO\.?', 'LTD\.?', 'U\.?S\.?A?\.?'],
        lambda rest, suffix: regexp_replace(rest, ',?\s+' || suffix || '$', ''),
        upper(nullif(trim(manufacturer_name, ' '), ''))
    ),
    ' '
)
