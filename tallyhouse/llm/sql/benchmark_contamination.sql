-- For each document, the words that lie in a window of a benchmark item, and the items of these windows.
with texts as (
    select true as is_item, item_id as id, text from benchmark
    union all
    select false, doc_id, text from documents
),
split as materialized (
    select row_number() over () as row_no, is_item, id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) as words
    from texts
),
item_windows as (
    select id::varchar as item_id, least(len(words), 10) as size,
        unnest([array_to_string(words[i:i + 9], ' ') for i in range(1, greatest(len(words) - 8, 2))]) as phrase
    from split
    where is_item and len(words) > 0
),
sized as (
    select row_no, words, unnest((select list(distinct size) from item_windows)) as size
    from split
    where not is_item
),
document_windows as (
    select row_no, size, unnest(range(1, len(words) - size + 2)) as place,
        unnest([array_to_string(words[i:i + size - 1], ' ') for i in range(1, len(words) - size + 2)]) as phrase
    from sized
),
hit_words as (
    select row_no, item_id, unnest(range(place, place + size)) as word
    from document_windows join item_windows using (size, phrase)
),
hits as (
    select row_no, count(distinct word) as n_hit, count(distinct item_id) as n_items,
        string_agg(distinct item_id, ',' order by item_id) as items
    from hit_words
    group by row_no
)
select id as doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
    sha256(coalesce(items, '')) as items_sha256, hits.row_no is not null as contaminated
from split left join hits on hits.row_no = split.row_no
where not is_item
