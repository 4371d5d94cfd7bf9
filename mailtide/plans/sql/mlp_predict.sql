with corpus as (from mails where side = 'test'),
chosen as (from versions where is_current and kind = 'mlp')
select mail_id, score as logit, 1 / (1 + exp(-score)) as probability, prediction
from corpus join verdicts using (text_id)
