-- with: valid_images, examples
SELECT batch_id, count(*)::INT AS n,
       list(image_id ORDER BY image_id) AS image_ids,
       list(label ORDER BY image_id) AS labels,
       list_transform(flatten(list(data ORDER BY image_id)), lambda v: v / 255) AS data
FROM (
    SELECT *, (row_number() OVER (ORDER BY image_id) - 1) // 50 AS batch_id
    FROM examples
    WHERE split = 'test'
)
GROUP BY batch_id
