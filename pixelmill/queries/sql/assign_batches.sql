-- with: valid_images, examples
SELECT image_id, split, number // 50 AS batch_id, (number % 50)::INT AS slot,
       (count(*) OVER (PARTITION BY split, number // 50))::INT AS batch_size
FROM (SELECT *, row_number() OVER (PARTITION BY split ORDER BY image_id) - 1 AS number FROM examples)
