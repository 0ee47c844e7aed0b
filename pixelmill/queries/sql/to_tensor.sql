-- with: valid_images
SELECT image_id, 3 AS channels, height, width, list_transform(data, lambda v: v / 255) AS data
FROM valid_images
