with corpus as (from mails where side = 'test'),
chosen as (from versions where is_current and kind = 'nb')
select mail_id, value_0 as score_0, value_1 as score_1, prediction
from corpus join verdicts using (text_id)
