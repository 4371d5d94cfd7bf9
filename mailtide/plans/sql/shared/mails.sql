-- The mails of both archives that have all three fields, with their encoded labels.
select *, label in ('0', '1') as is_example, md5(message) as text_id
from (
    select *, case label_raw when 'spam' then '1' when 'ham' then '0' else label_raw end as label
    from (select 'train' as side, * from train_mails union all select 'test', * from test_mails)
    where subject is not null and message is not null and label_raw is not null
)
