with corpus as (from mails where side = 'train')
select mail_id, batch_no, label, n_buckets, top_bucket, squared_length
from corpus join vector_summaries using (text_id)
