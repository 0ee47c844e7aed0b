SELECT *, CASE WHEN isfinite(loss) THEN loss END AS finite_loss
FROM train_steps
QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY attempt DESC) = 1
