with corpus as (from records where side = 'test'),
chosen as (from versions where is_current and kind = 'nb')
select line_id, record_key, tick, label, prediction,
       count(*) over (partition by line_id, record_key) as n_deliveries
from corpus join verdicts using (text_id)
qualify row_number() over (partition by line_id, record_key order by delivery_no desc) = 1
