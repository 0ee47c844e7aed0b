SELECT run_id, epoch, attempt,
       CASE WHEN isfinite(train_accuracy) THEN train_accuracy END AS train_accuracy,
       CASE WHEN isfinite(test_accuracy) THEN test_accuracy END AS test_accuracy,
       CASE WHEN isfinite(seconds) THEN seconds END AS seconds
FROM train_epochs
QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY attempt DESC) = 1
