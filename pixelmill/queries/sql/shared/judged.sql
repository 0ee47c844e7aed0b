SELECT *, prediction = label AS correct,
       ln(list_sum(list_transform(logits, lambda z: exp(z - list_max(logits)))))
           + (list_max(logits) - logits[label + 1]) AS loss
FROM scored
WHERE usable AND label BETWEEN 0 AND 9 AND split IN ('train', 'test')
