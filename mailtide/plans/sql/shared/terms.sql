-- The distinct terms of every text after both stop lists.
select text_id, term, code, (code % 4096)::int as bucket, count(*)::int as occurrences,
       count(*) / sum(count(*)) over (partition by text_id) as share,
       min(place)::int as first_position
from (
    select *, row_number() over (partition by text_id order by token_no, run_no) - 1 as place
    from runs
    where not is_token_dropped and not is_term_dropped
) join term_hashes using (term)
group by text_id, term, code
