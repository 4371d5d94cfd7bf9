with corpus as (from mails where side = 'train')
select mail_id, subject, label,
       coalesce(string_agg(token, ' ' order by token_no), '') as clean_message,
       count(token)::int as n_tokens
from corpus left join (from words where not is_dropped) using (text_id)
group by all
