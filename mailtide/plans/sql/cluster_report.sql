with corpus as (from mails where is_example),
chosen as (from versions where is_current and kind = 'kmeans'),
scored as (
    select 0 as part, label,
           (sum(if(side = 'train', if(label = '1', 1, -1), 0)) over cluster > 0)::int::varchar
               as prediction
    from corpus join verdicts using (text_id)
    window cluster as (partition by verdicts.prediction)
    qualify side = 'test'
)
select * exclude (part) from report
