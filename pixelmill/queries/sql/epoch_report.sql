-- with: epochs
SELECT run_id, epoch + 1 AS epoch_number, planned_epochs, train_accuracy, test_accuracy, seconds
FROM epochs LEFT JOIN train_runs USING (run_id)
