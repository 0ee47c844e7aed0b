-- with: scored
SELECT run_id, epoch, image_id, list_transform(terms, lambda t: t / list_sum(terms)) AS probabilities
FROM (
    SELECT *, list_transform(logits, lambda z: exp(z - list_max(logits))) AS terms
    FROM scored
    WHERE usable
)
