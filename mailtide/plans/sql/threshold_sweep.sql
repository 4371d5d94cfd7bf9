with corpus as (from mails where side = 'test' and is_example),
chosen as (from versions where is_current and kind = 'mlp'),
flags as (
    select threshold_pct, label, 1 / (1 + exp(-score)) > threshold_pct / 100 as is_flagged
    from (select unnest(range(1, 100))::int as threshold_pct)
    left join (from corpus join verdicts using (text_id)) on true
)
select threshold_pct, count(*) filter (is_flagged and label = '1') as tp,
       count(*) filter (is_flagged and label = '0') as fp,
       count(*) filter (not is_flagged and label = '1') as fn,
       count(*) filter (not is_flagged and label = '0') as tn,
       tp / greatest(tp + fp, 1) as precision, tp / greatest(tp + fn, 1) as recall,
       fp / greatest(fp + tn, 1) as false_positive_rate
from flags
group by threshold_pct
