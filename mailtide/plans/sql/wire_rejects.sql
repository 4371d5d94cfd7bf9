select line_id, tick, record_key, reason from members where side = 'train' and reason is not null
