with corpus as (from mails where side = 'train'),
first_pass as (
    select text_id, string_agg(token, ' ' order by token_no) as found,
           string_agg(token, ' ' order by token_no) filter (not is_dropped) as kept
    from words
    group by text_id
),
second_pass as (
    select text_id, string_agg(term, ' ' order by token_no, run_no) as found,
           string_agg(term, ' ' order by token_no, run_no) filter (not is_term_dropped) as kept
    from runs
    where not is_token_dropped
    group by text_id
)
select mail_id, regexp_replace(message, '[[:punct:]]', '', 'g') as unpunctuated,
       coalesce(first_pass.found, '') as tokens, coalesce(first_pass.kept, '') as kept_tokens,
       coalesce(second_pass.found, '') as terms, coalesce(second_pass.kept, '') as kept_terms
from corpus left join first_pass using (text_id) left join second_pass using (text_id)
