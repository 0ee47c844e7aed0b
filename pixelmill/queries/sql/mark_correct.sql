-- with: scored
SELECT run_id, epoch, image_id, label,
       CASE WHEN label BETWEEN 0 AND 9 THEN prediction = label END AS correct
FROM scored
