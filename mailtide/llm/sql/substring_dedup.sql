with texts as (
    select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
),
numbered as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from texts),
windows as (
    select doc_id, place, string_agg(word, ' ') over ahead as phrase
    from numbered
    window ahead as (partition by doc_id order by place rows between current row and 12 following)
    qualify count(*) over ahead = 13
),
removed as (
    select doc_id, unnest(range(place, place + 13)) as place
    from (from windows qualify doc_id > min(doc_id) over (partition by phrase))
),
kept as (
    select doc_id, count(*) as n_kept, string_agg(word, ' ' order by place) as text
    from numbered anti join removed using (doc_id, place)
    group by doc_id
)
select doc_id, len(words) as n_words, len(words) - coalesce(n_kept, 0) as n_removed,
       sha256(coalesce(text, '')) as kept_sha256
from texts left join kept using (doc_id)
