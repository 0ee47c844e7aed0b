-- with: scored, judged
WITH newest AS (
    SELECT run_id, epoch, label AS actual, prediction
    FROM judged
    WHERE split = 'test'
    QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)
)
SELECT run_id, label, class_name, epoch,
       count(*) FILTER (actual = label) AS n,
       count(*) FILTER (prediction = label) AS n_predicted,
       count(*) FILTER (actual = label AND prediction = label) AS n_correct,
       n_correct / nullif(n, 0) AS class_recall,
       n_correct / nullif(n_predicted, 0) AS class_precision
FROM (SELECT *, unnest(range(10))::INT AS label FROM newest) LEFT JOIN class_names USING (label)
GROUP BY run_id, label, class_name, epoch
