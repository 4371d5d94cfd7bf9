with corpus as (from records where side = 'test' and is_example),
chosen as (from versions where is_current and kind in ('nb', 'svm', 'mlp'))
select kind, ticks.tick, count(*) filter (label = '1' and prediction = '1') as tp,
       count(*) filter (label = '0' and prediction = '1') as fp,
       count(*) filter (label = '1' and prediction = '0') as fn,
       count(*) filter (label = '0' and prediction = '0') as tn,
       avg((label = prediction)::int) as accuracy
from corpus
join verdicts using (text_id)
join (select distinct tick from corpus) as ticks on corpus.tick <= ticks.tick
group by all
