with corpus as (from mails where side = 'train'),
used as (from corpus join terms using (text_id)),
commonest as (
    select bucket, term as top_term, sum(occurrences) as top_count
    from used
    group by bucket, term
    qualify row_number() over (partition by bucket order by top_count desc, term) = 1
)
select bucket, count(distinct term) as n_terms,
       coalesce(sum(occurrences), 0)::bigint as occurrences,
       count(distinct mail_id) as n_mails, top_term, top_count / sum(occurrences) as top_share
from (select unnest(range(4096))::int as bucket)
left join used using (bucket)
left join commonest using (bucket)
group by bucket, top_term, top_count
