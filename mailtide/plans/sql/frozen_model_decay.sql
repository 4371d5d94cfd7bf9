with corpus as (from mails where side = 'train' and is_example),
chosen as (from versions where is_current and kind in ('nb', 'svm', 'mlp'))
select kind, batch_no, count(*) as n_examples, avg((label = prediction)::int) as accuracy,
       avg((label = prediction)::int) filter (label = '1') as spam_recall,
       avg(if(kind = 'svm', greatest(0, 1 - m), ln(1 + exp(-m)))) as mean_loss
from (select *, if(label = '1', score, -score) as m from corpus join verdicts using (text_id))
group by kind, batch_no
