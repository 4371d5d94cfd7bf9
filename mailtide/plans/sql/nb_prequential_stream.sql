with corpus as (from records where side = 'train' and is_example),
testing as (select tick as model, * from corpus),
training as (from (select distinct model from testing) join corpus on tick < model)
select tick, coalesce(max(n), 0) as rows_before, count(*) as n_examples,
       sum((label = prediction)::int)::bigint as n_correct, n_correct / n_examples as accuracy
from testing
left join bayes_predictions using (model, text_id)
left join (select model, count(*) as n from training group by all) using (model)
group by tick
