-- The weights of every text. One of zero keeps a text without terms in every join.
select text_id, bucket, sum(occurrences)::int as occurrences, sum(share) as weight
from (
    select text_id, bucket, occurrences, share from terms
    union all
    select distinct md5(message), 0, 0, 0 from corpus
)
group by all
