-- with: scored
SELECT run_id, epoch, image_id, prediction
FROM scored
