with variants as (
    select unnest(['standard', 'with_subject', 'subject_only', 'no_stop_words', 'raw_counts'])
               as variant,
           4096 as width
),
corpus as (
    select variant, side, mail_id, label,
           case variant when 'with_subject' then subject || ' ' || message
                        when 'subject_only' then subject else message end as message
    from variants join mails on is_example
),
variant_weights as (
    select variant, side, mail_id, label, code % 4096 as bucket,
           if(variant = 'raw_counts', 1, 1 / count(*) over (partition by variant, side, mail_id))
               as weight
    from corpus join runs on text_id = md5(message) join term_hashes using (term)
    where variant = 'no_stop_words' or not (is_token_dropped or is_term_dropped)
)
select variant, count(*) filter (prediction = '1') as n_flagged, count(*) as n_test,
       count(*) filter (label = prediction) as n_correct, n_correct / n_test as accuracy
from variant_predictions
group by variant
