SELECT run_id, epoch, test_accuracy, train_accuracy,
       first_value(test_accuracy) OVER (PARTITION BY run_id ORDER BY epoch DESC)
           AS last_test_accuracy,
       count(*) OVER (PARTITION BY run_id) AS n_epochs
FROM epochs
WHERE epoch >= 0 AND test_accuracy IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY test_accuracy DESC, epoch) = 1
