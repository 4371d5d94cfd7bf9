with corpus as (from mails where side = 'train')
select mail_id, term, occurrences, first_position from corpus join terms using (text_id)
