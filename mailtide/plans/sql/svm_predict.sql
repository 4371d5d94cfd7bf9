with corpus as (from mails where side = 'test'),
chosen as (from versions where is_current and kind = 'svm')
select mail_id, score as margin, prediction from corpus join verdicts using (text_id)
