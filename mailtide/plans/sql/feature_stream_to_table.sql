with corpus as (from records where side = 'train')
select line_id, tick, record_key, label, n_buckets, top_bucket, squared_length
from corpus join vector_summaries using (text_id)
