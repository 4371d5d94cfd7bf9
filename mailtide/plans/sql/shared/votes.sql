-- Every mail of the corpus with the prediction of each classifier.
select mail_id, batch_no, label, max(prediction) filter (kind = 'nb') as nb,
       max(prediction) filter (kind = 'svm') as svm, max(prediction) filter (kind = 'mlp') as mlp,
       mode(prediction) as majority
from corpus join verdicts using (text_id)
group by all
