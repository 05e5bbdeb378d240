-- For each page, the longest rule that fits its URL, and that rule's verdict. Other pages are allowed.
with rules (rule_host, rule_path, rule_verdict) as (
    values
        ('org', '/', 'allow'),
        ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'),
        ('com', '/de/', 'block')
),
located as (
    select row_number() over () as row_no, page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
)
select page_id, host, path, rule_host || rule_path as rule, coalesce(rule_verdict, 'allow') as verdict
from located left join rules on ends_with('.' || host, '.' || rule_host) and starts_with(path, rule_path)
qualify row_number() over (partition by row_no order by length(rule) desc) = 1
