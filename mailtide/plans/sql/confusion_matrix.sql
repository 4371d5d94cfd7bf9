with corpus as (from mails where side = 'test'),
chosen as (from versions where is_current and kind in ('nb', 'svm', 'mlp'))
select kind, label, option as prediction, count(*) filter (given = option) as n_mails,
       n_mails / count(*) as share_of_label
from (
    select kind, label, prediction as given, unnest(['0', '1']) as option
    from corpus join verdicts using (text_id)
)
group by kind, label, option
