-- with: steps, epochs
SELECT run_id, coalesce(step_count, 0) AS n_steps, last_step, mean_loss,
       coalesce(epoch_count, 0) AS n_epochs, coalesce(last_epoch + 1, 0) AS next_epoch,
       greatest(step_attempt, epoch_attempt) AS last_attempt
FROM (
    SELECT run_id, count(*) AS step_count, max(step) AS last_step, avg(finite_loss) AS mean_loss,
           max(attempt) AS step_attempt
    FROM steps
    GROUP BY run_id
)
FULL JOIN (
    SELECT run_id, count(*) FILTER (epoch >= 0) AS epoch_count,
           max(epoch) FILTER (epoch >= 0) AS last_epoch, max(attempt) AS epoch_attempt
    FROM epochs
    GROUP BY run_id
) USING (run_id)
