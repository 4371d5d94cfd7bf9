with corpus as (from mails where is_example),
training as (select unnest(['learned', 'uniform']) as model, * from corpus where side = 'train'),
best as (
    select alpha_exp, model as prior, text_id, label as prediction,
           if(model = 'learned', ln(max(class_rows)), 0) + sum(weight * ln(
               (feature_sum + 10 ** alpha_exp) / (class_total + 4096 * 10 ** alpha_exp))) as score
    from features
    join (select *, unnest([-3, -2, -1, 0, 1]) as alpha_exp from bayes_cells) using (bucket)
    group by alpha_exp, model, text_id, label
    qualify score >= max(score) over (partition by alpha_exp, model, text_id) - 1e-12
)
select alpha_exp, prior, count(*) filter (prediction = '1') as n_flagged, count(*) as n_test,
       count(*) filter (label = prediction) as n_correct, n_correct / n_test as accuracy
from corpus join (
    select alpha_exp, prior, text_id, min(prediction) as prediction from best group by all
) using (text_id)
where side = 'test'
group by alpha_exp, prior
