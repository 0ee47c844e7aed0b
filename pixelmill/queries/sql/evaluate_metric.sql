-- with: scored, judged
SELECT run_id, epoch, split, metric, count(*) AS n, avg(value) AS value
FROM (
    SELECT run_id, epoch, split,
           unnest(['accuracy', 'top3', 'label_probability']) AS metric,
           unnest([(ahead = 0)::DOUBLE, (ahead < 3)::DOUBLE, exp(-loss)]) AS value
    FROM (
        SELECT *, len(list_filter(logits, lambda z, i:
                      z > logits[label + 1] OR (z = logits[label + 1] AND i <= label))) AS ahead
        FROM judged
    )
)
GROUP BY run_id, epoch, split, metric
