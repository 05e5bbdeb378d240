-- For each document, its words, symbols and repetitions, and whether it is too short or too repetitive.
with split as materialized (
    select row_number() over () as row_no, doc_id, coalesce(text, '') as content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') as words,
        [line for line in string_split(content, chr(10)) if regexp_matches(line, '[^\x20\x09-\x0D]')] as lines
    from documents
),
windows as (
    select row_no, unnest(range(1, len(words) - 1)) as place,
        unnest([words[i] || ' ' || words[i + 1] || ' ' || words[i + 2] for i in range(1, len(words) - 1)]) as phrase
    from split
),
repeated_windows as (
    select row_no, place from windows qualify count(*) over (partition by row_no, phrase) > 1
),
repeated as (
    select row_no, count(distinct word) as repeated_words
    from (select row_no, unnest(range(place, place + 3)) as word from repeated_windows)
    group by row_no
)
select doc_id, len(words) as n_words,
    length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) as n_symbols,
    len(lines) - len(list_distinct(lines)) as n_dup_lines,
    coalesce(repeated_words, 0) as n_repeat_words,
    n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed
from split left join repeated using (row_no)
