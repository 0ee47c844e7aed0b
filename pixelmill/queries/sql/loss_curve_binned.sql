-- with: steps
SELECT run_id, (50 * (step - lowest) // (highest - lowest + 1))::INT AS bin,
       min(step) AS first_step, max(step) AS last_step, count(*) AS n_steps,
       min(finite_loss) AS min_loss, avg(finite_loss) AS mean_loss, max(finite_loss) AS max_loss
FROM (
    SELECT *, (min(step) OVER run)::HUGEINT AS lowest, max(step) OVER run AS highest
    FROM steps
    WINDOW run AS (PARTITION BY run_id)
)
GROUP BY run_id, bin
