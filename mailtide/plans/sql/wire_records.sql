select line_id, tick, record_key, subject, message, label from records where side = 'train'
