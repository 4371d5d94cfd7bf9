-- Every white-space token of every text, and whether the first stop list drops it.
select *, lower(token) in (select word from stop_words where list_name = 'token') as is_dropped
from (
    select text_id, unnest(tokens) as token, generate_subscripts(tokens, 1) as token_no
    from (
        select md5(message) as text_id,
               regexp_extract_all(regexp_replace(message, '[[:punct:]]', '', 'g'),
                                  '[^\p{Z}\t-\r\x1c-\x1f\x85]+') as tokens
        from (select distinct message from corpus)
    )
)
