SELECT *, (19595 * r + 38470 * g + 7471 * b + 32768) // 65536 AS luma
FROM (
    SELECT image_id, split, height, width,
           unnest(range(height * width)) AS cell,
           unnest(data[1 : height * width]) AS r,
           unnest(data[height * width + 1 : 2 * height * width]) AS g,
           unnest(data[2 * height * width + 1 :]) AS b
    FROM valid_images
)
