-- with: steps
SELECT run_id, step, count(finite_loss) OVER recent AS n_losses,
       avg(finite_loss) OVER recent AS smoothed_loss
FROM steps
WINDOW recent AS (PARTITION BY run_id ORDER BY step RANGE BETWEEN 49 PRECEDING AND CURRENT ROW)
