-- with: scored, judged
SELECT run_id, epoch, split, count(*) AS n, count(*) FILTER (correct) AS n_correct,
       n_correct / n AS accuracy
FROM judged
GROUP BY run_id, epoch, split
