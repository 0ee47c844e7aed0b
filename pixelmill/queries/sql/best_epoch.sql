-- with: epochs, peaks
SELECT * EXCLUDE (n_epochs)
FROM peaks
