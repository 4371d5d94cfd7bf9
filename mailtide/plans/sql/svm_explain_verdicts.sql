with corpus as (from mails where side = 'test'),
chosen as (from versions where is_current and kind = 'svm'),
factors as (
    select generate_subscripts(weights[1], 1) - 1 as bucket, unnest(weights[1]) as factor
    from chosen
)
select mail_id,
       row_number() over (partition by mail_id order by round(share * factor, 12) desc, term)::int
           as place,
       term, share * factor as contribution
from corpus join verdicts using (text_id) join terms using (text_id) join factors using (bucket)
where prediction = '1' and factor > 0
qualify place <= 3
