with corpus as (from mails where side = 'train' and is_example),
training as (select 0 as model, * from corpus),
commonest as (
    select bucket, term as top_term
    from corpus join terms using (text_id)
    group by bucket, term
    qualify row_number() over (partition by bucket order by sum(occurrences) desc, term) = 1
),
ratios as (
    select label, bucket, if(label = '1', 1, -1) as sign,
           sum(sign * log_prob) over (partition by bucket) as log_ratio
    from binary_cells
)
select label,
       row_number() over (partition by label order by round(sign * log_ratio, 9) desc, bucket)::int
           as place,
       bucket, log_ratio, top_term
from ratios join commonest using (bucket)
qualify place <= 50
