with corpus as (from records where side = 'test'),
chosen as (from versions where is_current and kind = 'kmeans'),
scored as (select tick as part, label, prediction from corpus join verdicts using (text_id))
select part as tick, * exclude (part) from report
