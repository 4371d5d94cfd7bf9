select mail_id, row_number() over (order by batch_no, mail_id) - 1 as seq_no,
       seq_no // 500 as batch_500, seq_no // 1000 as batch_1000,
       seq_no // 2000 as batch_2000, seq_no // 5000 as batch_5000
from mails
where side = 'train' and is_example
