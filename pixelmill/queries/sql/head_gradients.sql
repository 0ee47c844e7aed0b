-- with: valid_images, examples, pixels, means, head_scores
WITH classes AS (
    SELECT label, means, unnest(range(10)) AS k, unnest(logits) AS logit,
           ln(list_sum(list_transform(logits, lambda z: exp(z)))) AS log_total,
           logits[label + 1] AS label_logit
    FROM head_scores JOIN examples USING (image_id)
    WHERE split = 'train'
), terms AS (
    SELECT *, unnest(range(4)) AS j, unnest(list_append(means, 1)) AS input FROM classes
)
SELECT CASE WHEN j < 3 THEN 'head.weight' ELSE 'head.bias' END AS param_name,
       (CASE WHEN j < 3 THEN 3 * k + j ELSE k END)::INT AS pos,
       avg((exp(logit - log_total) - (k = label)::INT) * input) AS gradient,
       count(*) AS n, avg(log_total - label_logit) AS loss
FROM terms
GROUP BY k, j
