-- What the models built from `training` predict for the rows of `testing` (model, text_id).
select model, text_id, min(label) as prediction
from (
    select model, text_id, label,
           ln(max(class_rows)) + sum(weight * ln((feature_sum + 1) / (class_total + 4096))) as score
    from (select distinct model, text_id from testing)
    join features using (text_id)
    join bayes_cells using (model, bucket)
    group by model, text_id, label
    qualify score >= max(score) over (partition by model, text_id) - 1e-12
)
group by all
