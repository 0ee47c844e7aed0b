SELECT image_id, [avg(r) / 255, avg(g) / 255, avg(b) / 255] AS means
FROM pixels
GROUP BY image_id
