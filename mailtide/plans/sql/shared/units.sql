-- For every text and chosen model, one value per weight list: a class's log likelihood, the
-- margin, a hidden unit's input, or a centre's squared distance.
with lists as (
    select model_name, kind, generate_subscripts(weights, 1) as unit, unnest(weights) as list,
           unnest(counts) / list_sum(counts) as prior, unnest(biases) as bias,
           unnest(out_weights) as out_weight
    from chosen
),
cells as (
    select model_name, unit, bucket,
           case kind when 'nb' then ln((cell + 1) / (total + 4096))
                     when 'kmeans' then -2 * cell else cell end as factor
    from (
        select model_name, kind, unit, list_sum(list) as total, unnest(list) as cell,
               generate_subscripts(list, 1) - 1 as bucket
        from lists
    )
),
starts as materialized (
    select model_name, kind, unit, out_weight,
           case kind when 'nb' then ln(prior)
                     when 'kmeans' then list_dot_product(list, list) else bias end as start
    from lists
)
select model_name, kind, text_id, unit, out_weight,
       start + product + if(kind = 'kmeans', squared_length, 0) as value
from (
    select model_name, unit, text_id, sum(weight * factor) as product,
           sum(weight * weight) as squared_length
    from features join cells using (bucket)
    group by all
) join starts using (model_name, unit)
