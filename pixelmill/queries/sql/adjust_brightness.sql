-- with: valid_images
SELECT image_id, height, width, list_transform(data, lambda v: least(255, 9 * v // 8)) AS data
FROM valid_images
