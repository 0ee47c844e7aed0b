-- with: scored, judged
SELECT run_id, epoch, split, count(*) AS n, avg(loss) AS loss
FROM judged
GROUP BY run_id, epoch, split
