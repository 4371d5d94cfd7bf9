with corpus as (from mails where side = 'train')
select mail_id, bucket, occurrences, weight
from corpus join features using (text_id)
where occurrences > 0
