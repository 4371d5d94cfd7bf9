with corpus as (from mails where side = 'test'),
chosen as (from versions where is_current and kind = 'kmeans')
select mail_id, prediction::int as cluster, score as squared_distance
from corpus join verdicts using (text_id)
