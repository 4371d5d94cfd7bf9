with corpus as (from mails where side = 'train' and is_example),
placed as (
    select *, {'size': size, 'index': place // size} as model
    from (
        select label, text_id, row_number() over (order by batch_no, mail_id) - 1 as place,
               unnest([500, 1000, 2000, 5000]) as size
        from corpus
    )
),
testing as (from placed where place % 5 = 0),
training as (
    select batch.model, label, text_id
    from (select distinct model from placed) as batch
    join placed on placed.size = batch.model.size and placed.model.index <= batch.model.index
    where place % 5 <> 0
)
select model.size as batch_size, model.index as batch_index, coalesce(max(n), 0) as rows_seen,
       count(*) as n_holdout, avg((label = prediction)::int) as accuracy
from testing
left join bayes_predictions using (model, text_id)
left join (select model, count(*) as n from training group by all) using (model)
group by model
