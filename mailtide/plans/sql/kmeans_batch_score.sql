with corpus as (from mails where side = 'train'),
chosen as (from versions where is_current and kind = 'kmeans')
select batch_no, count(*) as n_mails, count(*) filter (prediction = '0') as size_0,
       count(*) filter (prediction = '1') as size_1, -sum(score) as neg_inertia,
       avg(score) as mean_squared_distance
from corpus join verdicts using (text_id)
group by batch_no
