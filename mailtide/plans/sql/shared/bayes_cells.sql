-- For each model of `training` (model, label, text_id): its rows and feature sums per label.
select model, label, bucket, class_rows, coalesce(feature_sum, 0) as feature_sum,
       coalesce(sum(feature_sum) over (partition by model, label), 0) as class_total
from (
    select model, label, count(*) as class_rows, unnest(range(4096))::int as bucket
    from training
    group by model, label
) left join (
    select model, label, bucket, sum(weight) as feature_sum
    from training join features using (text_id)
    group by all
) using (model, label, bucket)
