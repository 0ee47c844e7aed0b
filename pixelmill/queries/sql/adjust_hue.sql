-- with: valid_images, pixels
WITH hsv AS (
    SELECT *, greatest(r, g, b) AS top, top - least(r, g, b) AS chroma,
           CASE WHEN chroma = 0 THEN 0
                WHEN top = r THEN (g - b) / chroma + 6
                WHEN top = g THEN (b - r) / chroma + 2
                ELSE (r - g) / chroma + 4 END + 0.6 AS sixths
    FROM pixels
), channels AS (
    SELECT *, unnest([0, 1, 2]) AS channel, (unnest([5, 3, 1]) + sixths) % 6 AS k FROM hsv
)
SELECT image_id, height, width,
       list(floor(top - chroma * greatest(0, least(k, 4 - k, 1)) + 0.5)::INT ORDER BY channel, cell)
           AS data
FROM channels
GROUP BY image_id, height, width
