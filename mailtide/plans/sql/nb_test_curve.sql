with corpus as (from mails where is_example),
batches as (select distinct batch_no as model from corpus where side = 'train'),
training as (from batches join corpus on side = 'train' and batch_no <= model),
testing as (from batches join corpus on side = 'test')
select model as batch_no, rows_seen,
       count(*) filter (label = '1' and prediction = '1') as tp,
       count(*) filter (label = '0' and prediction = '1') as fp,
       count(*) filter (label = '1' and prediction = '0') as fn,
       count(*) filter (label = '0' and prediction = '0') as tn,
       avg((label = prediction)::int) as accuracy
from (select model, count(*) as rows_seen from training group by all)
left join (from testing join bayes_predictions using (model, text_id)) using (model)
group by all
