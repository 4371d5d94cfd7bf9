-- The one model built from `training`, with both labels whether or not it has seen them.
select label, bucket, coalesce(class_rows, 0) as class_rows,
       coalesce(feature_sum, 0) as feature_sum,
       ln((coalesce(feature_sum, 0) + 1) / (coalesce(class_total, 0) + 4096)) as log_prob
from (select label, unnest(range(4096))::int as bucket from (values ('0'), ('1')) as known (label))
left join bayes_cells using (label, bucket)
