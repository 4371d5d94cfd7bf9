with corpus as (from mails where side = 'train'),
chosen as (from versions where is_current and kind = 'kmeans'),
assigned as (
    select text_id, prediction::int as cluster, count(*) over (partition by prediction) as size,
           count(*) over () - size as other_size
    from corpus join verdicts using (text_id)
),
gaps as (
    select cluster, term, count(*) as n_mails,
           n_mails / size
               - (sum(n_mails) over (partition by term) - n_mails) / greatest(other_size, 1)
               as share_gap
    from assigned join terms using (text_id)
    group by cluster, term, size, other_size
)
select cluster,
       row_number() over (partition by cluster order by round(share_gap, 9) desc, term)::int
           as place,
       term, n_mails, share_gap
from gaps
qualify place <= 20
