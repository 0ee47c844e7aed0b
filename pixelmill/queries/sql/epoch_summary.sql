-- with: steps, epochs
SELECT run_id, epoch, coalesce(step_count, 0) AS n_steps,
       coalesce(image_count, 0)::BIGINT AS n_images, lr, mean_loss,
       train_accuracy - test_accuracy AS accuracy_gap,
       CASE WHEN seconds > 0 THEN image_count / seconds END AS images_per_second
FROM (
    SELECT run_id, epoch, count(*) AS step_count, sum(n) FILTER (n > 0) AS image_count,
           max(lr) FILTER (isfinite(lr)) AS lr,
           sum(n * loss) FILTER (n > 0 AND isfinite(loss))
               / sum(n) FILTER (n > 0 AND isfinite(loss)) AS mean_loss
    FROM steps
    GROUP BY run_id, epoch
)
FULL JOIN epochs USING (run_id, epoch)
WHERE epoch >= 0
