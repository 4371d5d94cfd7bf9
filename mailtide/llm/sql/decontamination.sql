with texts as (
    select doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from (select doc_id, text from documents union all by name select item_id, text from benchmark)
),
windows as (
    select item_id, words[place:place + 9] as phrase
    from (select *, unnest(generate_series(1, greatest(len(words) - 9, 1))) as place from texts)
    where doc_id is null and len(words) > 0
),
stretches as (
    select doc_id, place, list(word) over ahead as onward
    from (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from texts)
    where doc_id is not null
    window ahead as (partition by doc_id order by place rows between current row and 9 following)
),
hits as (
    select doc_id, item_id::varchar as item, unnest(range(place, place + len(phrase))) as hit
    from (select *, unnest((select list(distinct len(phrase)) from windows)) as size from stretches)
    join windows on onward[1:size] = phrase
),
totals as (
    select doc_id, count(distinct hit) as n_hit, count(distinct item) as n_items,
           string_agg(distinct item, ',' order by item) as items
    from hits
    group by doc_id
)
select doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
       sha256(coalesce(items, '')) as items_sha256, totals.n_hit is not null as contaminated
from texts left join totals using (doc_id)
where doc_id is not null
