with corpus as (from mails where side = 'test' and is_example),
chosen as (from versions where is_current and kind in ('nb', 'svm', 'mlp')),
pairs as (
    select kind_a, kind_b, label, if(kind_a = 'mlp', mlp, nb) as a, if(kind_b = 'nb', nb, svm) as b
    from (values ('mlp', 'nb'), ('mlp', 'svm'), ('nb', 'svm')) as kinds (kind_a, kind_b)
    left join votes on true
)
select kind_a, kind_b, count(*) filter (a = label and b = label) as both_right,
       count(*) filter (a = label and b <> label) as only_a_right,
       count(*) filter (a <> label and b = label) as only_b_right,
       count(*) filter (a <> label and b <> label) as both_wrong, avg((a = b)::int) as agreement
from pairs
group by all
