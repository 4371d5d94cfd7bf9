select mail_id, batch_no,
       case label_raw when 'spam' then '1' when 'ham' then '0' else label_raw end as label,
       case when subject is null then 'null_subject' when message is null then 'null_message'
            when label is null then 'null_label' when label not in ('0', '1') then 'unknown_label'
            else 'ok' end as status
from train_mails
