-- with: valid_images
SELECT image_id, height, width, flipped,
       list(v ORDER BY pos // width, CASE WHEN flipped THEN -pos ELSE pos END) AS data
FROM (
    SELECT image_id, height, width, md5(concat_ws(':', 42, 0, image_id, 'flip')) < '8' AS flipped,
           unnest(range(len(data))) AS pos, unnest(data) AS v
    FROM valid_images
)
GROUP BY image_id, height, width, flipped
