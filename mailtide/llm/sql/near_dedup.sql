with recursive texts as (
    select doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') as words
    from documents
),
shingles as (
    select distinct doc_id, string_agg(word, ' ') over ahead as shingle
    from (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from texts)
    window ahead as (partition by doc_id order by place rows between current row and 4 following)
    qualify count(*) over ahead = 5 or place = 1
),
sized as (select *, count(*) over (partition by doc_id) as size from shingles),
links as (
    select ours.doc_id, theirs.doc_id as other
    from sized as ours join sized as theirs using (shingle)
    group by ours.doc_id, theirs.doc_id, ours.size, theirs.size
    having 100 * count(*) >= 75 * (ours.size + theirs.size - count(*))
),
reached as (
    select doc_id, doc_id as target from documents
    union
    select links.doc_id, target from links join reached on reached.doc_id = other
    where target < links.doc_id
)
select doc_id, coalesce(size, 0) as n_shingles, component_id, doc_id = component_id as kept
from (select doc_id, min(target) as component_id from reached group by doc_id)
left join (select distinct doc_id, size from sized) using (doc_id)
