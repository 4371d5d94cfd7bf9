-- Precision, recall, F1 and support for each part of `scored` (part, label, prediction).
with counted as (
    select part, name, sum(actual) as support, sum(hit) as hits,
           coalesce(hits / nullif(sum(1 - actual), 0), 0) as precision,
           coalesce(hits / nullif(support, 0), 0) as recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) as f1
    from (
        select part, label as name, 1 as actual, (label = prediction)::int as hit from scored
        union all
        select part, prediction, 0, 0 from scored
    )
    group by part, name
)
select part, 'class' as row_kind, name as label, precision, recall, f1, support::bigint as support
from counted
union all
select part, 'macro', 'all', avg(precision), avg(recall), avg(f1), sum(support)::bigint
from counted group by part
union all
select part, 'weighted', 'all', weighted_avg(precision, support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::bigint
from counted group by part
union all
select part, 'accuracy', 'all', null, null, sum(hits) / sum(support), sum(support)::bigint
from counted group by part
