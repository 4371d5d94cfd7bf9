with corpus as (from mails where side = 'test' and is_example),
chosen as (from versions where is_current and kind in ('nb', 'svm', 'mlp'))
select kind, label,
       row_number() over (partition by kind, label order by round(abs(score), 8) desc, mail_id)::int
           as place,
       mail_id, subject, score
from corpus join verdicts using (text_id)
where label <> prediction
qualify place <= 50
