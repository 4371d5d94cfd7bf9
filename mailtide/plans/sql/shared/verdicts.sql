-- The score and prediction of every chosen model for every text.
select model_name, kind, text_id, value_0, value_1,
       case kind when 'nb' then value_1 - value_0 when 'svm' then value_0
                 when 'mlp' then output + out_bias else least(value_0, value_1) end as score,
       (case kind when 'nb' then score > 1e-12 when 'kmeans' then value_0 - value_1 > 1e-12
                  else score > 0 end)::int::varchar as prediction
from (
    select model_name, kind, text_id, max(value) filter (unit = 1) as value_0,
           max(value) filter (unit = 2) as value_1, sum(greatest(value, 0) * out_weight) as output
    from units
    group by all
) join (select model_name, out_bias from chosen) using (model_name)
