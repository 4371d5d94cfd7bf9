-- The letter and number runs of every token, and whether either stop list drops them.
select text_id, token_no, run_no, term, is_dropped as is_token_dropped,
       term in (select word from stop_words where list_name = 'term') as is_term_dropped
from (
    select *, unnest(found) as term, generate_subscripts(found, 1) as run_no
    from (select *, regexp_extract_all(lower(token), '[\p{L}\p{N}]{2,}') as found from words)
)
