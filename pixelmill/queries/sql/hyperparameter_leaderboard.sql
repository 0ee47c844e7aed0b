-- with: epochs, peaks
SELECT base_lr, dropout_rate, batch_size, count(*) AS n_runs, avg(test_accuracy) AS mean_peak,
       max(test_accuracy) AS best_peak,
       first(run_id ORDER BY test_accuracy DESC, run_id) AS best_run_id,
       (rank() OVER (ORDER BY max(test_accuracy) DESC))::INT AS place
FROM train_runs JOIN peaks USING (run_id)
WHERE isfinite(base_lr) AND isfinite(dropout_rate) AND batch_size IS NOT NULL
GROUP BY base_lr, dropout_rate, batch_size
