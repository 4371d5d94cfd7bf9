with corpus as (from mails where side = 'test'),
chosen as (from versions where is_current and kind in ('nb', 'svm', 'mlp')),
scored as (select kind as part, label, prediction from corpus join verdicts using (text_id))
select part as kind, * exclude (part) from report
