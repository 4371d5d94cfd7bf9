with corpus as (
    select text as message, md5(text) as text_id, lang as label, doc_id % 5 = 0 as is_holdout
    from documents
    where text is not null and lang is not null
),
training as (select unnest(['learned', 'uniform']) as model, * from corpus where not is_holdout),
best as (
    select model, text_id, label as prediction,
           if(model = 'learned', ln(max(class_rows)), 0)
               + sum(weight * ln((feature_sum + 1) / (class_total + 4096))) as score
    from features join bayes_cells using (bucket)
    group by model, text_id, label
    qualify score >= max(score) over (partition by model, text_id) - 1e-12
),
scored as (
    select model as part, label, prediction
    from corpus
    join (select model, text_id, min(prediction) as prediction from best group by all)
        using (text_id)
    where is_holdout
)
select part as prior, * exclude (part) from report
