with corpus as (from mails where side = 'test'),
chosen as (from versions where kind in ('nb', 'svm', 'mlp', 'kmeans')),
picks as (
    select kind, 'latest' as pick, max(version_no) as version_no from chosen group by kind
    union all
    select kind, 'pinned', min(version_no) from chosen group by kind
)
select kind, pick, prediction, version_no, rows_seen, count(*) as n_mails
from picks
join (select kind, version_no, model_name, rows_seen from chosen) using (kind, version_no)
join verdicts using (kind, model_name)
join corpus using (text_id)
group by all
