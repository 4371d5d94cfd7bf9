with corpus as (from records where side = 'test'),
chosen as (from versions where is_current and kind = 'svm')
select tick, model_name, count(*) as n_records, count(*) filter (label = prediction) as n_correct,
       n_correct / n_records as accuracy
from corpus join verdicts using (text_id)
group by tick, model_name
