-- The size, largest bucket and squared length of every text's vector.
select text_id, count(*) filter (occurrences > 0)::int as n_buckets,
       first(bucket order by occurrences desc, bucket) filter (occurrences > 0) as top_bucket,
       sum(weight * weight) as squared_length
from features
group by text_id
