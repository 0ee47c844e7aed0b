-- with: valid_images, pixels
SELECT image_id, height, width,
       list(least(255, greatest(0, floor(luma + 1.125 * (v - luma))))::INT ORDER BY channel, cell)
           AS data
FROM (SELECT *, unnest([0, 1, 2]) AS channel, unnest([r, g, b]) AS v FROM pixels)
GROUP BY image_id, height, width
