-- with: epochs, peaks
SELECT run_id, n_epochs, epoch AS best_epoch, test_accuracy AS best_accuracy
FROM peaks
