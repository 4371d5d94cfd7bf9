with corpus as (from mails where side = 'train' and is_example),
testing as (select batch_no as model, * from corpus),
training as (from (select distinct model from testing) join corpus on batch_no <> model)
select batch_no, coalesce(max(n), 0) as n_train, count(*) as n_test,
       sum((label = prediction)::int)::bigint as n_correct, n_correct / n_test as accuracy
from testing
left join bayes_predictions using (model, text_id)
left join (select model, count(*) as n from training group by all) using (model)
group by batch_no
