-- with: valid_images, pixels
SELECT image_id, height, width,
       list_transform(data, lambda v:
           least(255, greatest(0, floor(grey + 1.125 * (v - grey))))::INT) AS data
FROM valid_images
JOIN (SELECT image_id, floor(avg(luma) + 0.5) AS grey FROM pixels GROUP BY image_id) USING (image_id)
