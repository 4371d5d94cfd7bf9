with corpus as (from mails where is_example),
variants as (
    select width as variant, width from unnest([256, 1024, 4096, 16384, 65536]) as t (width)
),
variant_weights as (
    select variant, side, mail_id, label, code % width as bucket, share as weight
    from corpus join terms using (text_id), variants
),
used as (
    select variant, count(distinct bucket) as n
    from variant_weights
    where side = 'train'
    group by all
)
select variant as n_buckets, coalesce(max(n), 0)::int as used_buckets, count(*) as n_test,
       count(*) filter (label = prediction) as n_correct, n_correct / n_test as accuracy
from variant_predictions left join used using (variant)
group by variant
