with corpus as (from mails where side = 'test' and is_example),
chosen as (from versions where kind in ('nb', 'svm', 'mlp'))
select model_name, chosen.kind, version_no, count(label) as n_examples,
       count(*) filter (label = prediction) as n_correct,
       avg((label = prediction)::int) as accuracy, is_current,
       rank() over (partition by chosen.kind order by n_correct desc, version_no desc) = 1
           as is_best
from chosen left join (from corpus join verdicts using (text_id)) using (model_name)
group by model_name, chosen.kind, version_no, is_current
