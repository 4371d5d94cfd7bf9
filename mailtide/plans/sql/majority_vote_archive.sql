with corpus as (from mails where side = 'train'),
chosen as (from versions where is_current and kind in ('nb', 'svm', 'mlp'))
select mail_id, batch_no, nb as nb_prediction, svm as svm_prediction, mlp as mlp_prediction,
       majority as prediction
from votes
