with sizes as (
    select floor(epoch_us(received_at) / 1e6)::bigint as tick, count(*) as n_lines
    from train_lines
    group by all
)
select tick, n_lines, count(label) filter (reason is null) as n_records, count(reason) as n_rejects,
       count(distinct label) filter (reason is null) as n_labels,
       case when n_rejects > 0 then 'failed' when n_records = 0 then 'empty'
            when n_records = 1 then 'too_small'
            when list_sort(list(distinct label)) = ['0', '1'] then 'ok' else 'bad_classes'
       end as status
from sizes left join (from members where side = 'train') using (tick)
group by tick, n_lines
