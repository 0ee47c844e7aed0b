-- with: valid_images
SELECT split, batch_id, 3 AS channels, height, width, count(*) AS n_images,
       count(*) FILTER (label BETWEEN 0 AND 9) AS n_labels,
       count(*) OVER (PARTITION BY split, batch_id) = 1 AND n_labels = n_images AS stackable
FROM (
    SELECT *, (row_number() OVER (PARTITION BY split ORDER BY image_id) - 1) // 50 AS batch_id
    FROM valid_images
    WHERE split IN ('train', 'test')
)
GROUP BY split, batch_id, height, width
