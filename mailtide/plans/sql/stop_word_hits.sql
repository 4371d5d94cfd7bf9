with corpus as (from mails where side = 'train'),
drops as (
    select 'token' as list_name, lower(token) as word, text_id from words where is_dropped
    union all
    select 'term', term, text_id from runs where is_term_dropped and not is_token_dropped
)
select list_name, word, count(mail_id) as n_dropped, count(distinct mail_id) as n_mails
from (select distinct list_name, word from stop_words where list_name in ('token', 'term'))
left join (from drops join corpus using (text_id)) using (list_name, word)
group by all
