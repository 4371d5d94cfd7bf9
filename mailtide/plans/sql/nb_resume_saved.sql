with corpus as (from mails where side = 'train' and is_example),
training as (select 0 as model, * from corpus),
saved as (
    select label, saved_rows, generate_subscripts(list, 1) - 1 as bucket, unnest(list) as saved_sum
    from (
        select unnest(['0', '1']) as label, unnest(counts) as saved_rows, unnest(weights) as list
        from versions
        where is_current and kind = 'nb'
    )
)
select label, bucket,
       (select max(version_no) + 1 from saved_models where kind = 'nb') as version_no,
       class_rows + saved_rows as class_rows, feature_sum + saved_sum as feature_sum
from binary_cells join saved using (label, bucket)
