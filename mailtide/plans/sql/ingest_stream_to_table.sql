select tick, count(*) filter (reason is null) as n_records,
       count(*) filter (reason is null and label = '1') as n_spam,
       count(*) filter (reason is null and label = '0') as n_ham,
       n_records - n_spam - n_ham as n_other,
       coalesce(sum(length(message)) filter (reason is null), 0)::bigint as message_chars,
       count(reason) as n_rejects
from members
where side = 'train'
group by tick
