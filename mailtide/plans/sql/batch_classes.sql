select batch_no, label,
       (rank() over (partition by batch_no order by label) - 1)::int as class_index,
       count(*) as n_mails, count(*) / sum(count(*)) over (partition by batch_no) as share,
       rank() over (partition by label order by batch_no) = 1 as is_new
from mails
where side = 'train'
group by batch_no, label
