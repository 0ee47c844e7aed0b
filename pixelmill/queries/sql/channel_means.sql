-- with: valid_images, pixels, means
SELECT image_id, unnest([0, 1, 2]) AS channel, unnest(means) AS mean
FROM means
