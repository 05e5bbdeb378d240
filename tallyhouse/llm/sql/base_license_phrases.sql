-- For each document, where the words of the three base licence phrases stand.
with split as materialized (
    select row_number() over () as row_no, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) as words
    from documents
),
single_words as (
    select row_no, unnest(range(len(words))) as place, unnest(words) as word from split
),
places as (
    select row_no, place,
        word || ' ' || lead(word) over in_text || ' ' || lead(word, 2) over in_text as three,
        case
            when three = 'under the mit' and lead(word, 3) over in_text = 'license' then 'mit'
            when three = 'apache license version' and lead(word, 3) over in_text = '2' then 'apache-2'
            when three = 'cc by nc' then 'cc-by-nc'
        end as label
    from single_words
    window in_text as (partition by row_no order by place)
),
found as (
    select row_no, count(*) as n_base, min(place) as first_word, max(place) as last_word,
        string_agg(distinct label, ',' order by label) as base_labels
    from places
    where label is not null
    group by row_no
)
select doc_id, len(words) as n_words, coalesce(n_base, 0) as n_base, first_word, last_word,
    coalesce(base_labels, '') as base_labels
from split left join found using (row_no)
