with corpus as (from mails where is_example),
training as (select 0 as model, * from corpus where side = 'train'),
testing as (select 0 as model, * from corpus where side = 'test'),
scored as (select model as part, * from testing join bayes_predictions using (model, text_id))
select * exclude (part) from report
