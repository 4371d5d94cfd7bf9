-- Naive Bayes on the archives for each of `variants` (variant, width), whose features are in
-- `variant_weights` (variant, side, mail_id, label, bucket, weight): every test mail's prediction.
with sums as (
    select variant, bucket, sum(if(side = 'train' and label = '1', weight, 0)) as spam,
           sum(if(side = 'train' and label = '0', weight, 0)) as ham
    from variant_weights
    group by all
),
odds as (
    select variant, bucket, ln((spam + 1) / (sum(spam) over whole + width))
                            - ln((ham + 1) / (sum(ham) over whole + width)) as log_odds
    from sums join variants using (variant)
    window whole as (partition by variant)
),
evidence as (
    select variant, mail_id, sum(weight * log_odds) as log_odds
    from variant_weights join odds using (variant, bucket)
    where side = 'test'
    group by all
),
priors as (
    select variant, count(*) filter (label = '1') as n_spam, count(*) filter (label = '0') as n_ham
    from variants join mails on side = 'train' and is_example
    group by all
)
select variant, label,
       (case when n_spam = 0 or n_ham = 0 then n_spam > 0
             else ln(n_spam / n_ham) + coalesce(log_odds, 0) > 1e-12
        end)::int::varchar as prediction
from priors join mails on side = 'test' and is_example left join evidence using (variant, mail_id)
