-- Each member of each readable line of both streams, and one row for each unreadable line.
with lines as materialized (
    select *, row_number() over () as line_no, floor(epoch_us(received_at) / 1e6)::bigint as tick,
           coalesce(case when json_valid(payload) then json_type(payload) = 'OBJECT' end, false)
               as is_readable
    from (select 'train' as side, * from train_lines union all select 'test', * from test_lines)
),
named as materialized (
    select line_no, record_key, arg_max_null(value, place) as record
    from (
        select line_no, unnest(json_keys(payload)) as record_key, unnest(payload -> '$.*') as value,
               generate_subscripts(json_keys(payload), 1) as place
        from lines
        where is_readable
    )
    group by all
),
fields as (
    select line_no, record_key, name, min(position) as place,
           arg_max_null(if(json_type(value) in ('OBJECT', 'ARRAY'), null, value ->> '$'), position)
               as text
    from (
        select line_no, record_key, unnest(json_keys(record)) as name,
               unnest(record -> '$.*') as value,
               generate_subscripts(json_keys(record), 1) as position
        from named
        where json_type(record) = 'OBJECT'
    )
    group by all
),
bound as (
    select line_no, record_key, list(text order by place) as texts,
           case when count(place) <> 3 then 'bad_shape' when count(text) < 3 then 'bad_field' end
               as fault
    from named left join fields using (line_no, record_key)
    group by all
)
select side, line_no, line_id, tick, record_key, texts[1] as subject, texts[2] as message,
       case texts[3] when 'spam' then '1' when 'ham' then '0' else texts[3] end as label,
       if(is_readable, fault, 'bad_line') as reason, delivery_no
from (
    select * exclude (payload), rank() over (order by received_at, payload) as delivery_no
    from lines
) left join bound using (line_no)
where record_key is not null or not is_readable
