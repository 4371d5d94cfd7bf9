with corpus as (from mails where side = 'train' and is_example),
chosen as (from versions where is_current and kind = 'svm')
select subject, count(*) as n_mails, count(*) filter (label = '1') as n_spam,
       count(*) filter (label = '1' and prediction = '0') as n_missed,
       count(*) filter (label = '0' and prediction = '1') as n_blocked,
       median(score) as median_margin
from corpus join verdicts using (text_id)
group by subject
