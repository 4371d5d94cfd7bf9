with corpus as (from mails where side = 'test' and is_example),
chosen as (from versions where is_current and kind in ('nb', 'svm', 'mlp')),
ranked as (
    select kind, label,
           rank() over (partition by kind order by round(score, 8))
               + (count(*) over (partition by kind, round(score, 8)) - 1) / 2 as mid_rank
    from corpus join verdicts using (text_id)
)
select kind, count(*) filter (label = '1') as n_spam, count(*) filter (label = '0') as n_ham,
       (sum(mid_rank) filter (label = '1') - n_spam * (n_spam + 1) / 2) / nullif(n_spam * n_ham, 0)
           as auc
from chosen left join ranked using (kind)
group by kind
