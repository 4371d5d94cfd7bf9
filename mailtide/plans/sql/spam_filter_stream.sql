with corpus as (from records where side = 'test'),
chosen as (from versions where is_current and kind = 'svm')
select line_id, tick, record_key, subject, score as margin, if(score > 0, 'spam', 'ham') as folder
from corpus join verdicts using (text_id)
