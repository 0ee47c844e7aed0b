-- with: valid_maps, map_cells
WITH placed AS (
    SELECT *, pos // width % height AS y, pos % width AS x FROM map_cells
), in_rows AS (
    SELECT *, unnest([y // 2, (y + 1) // 2]) AS window_y FROM placed
), in_windows AS (
    SELECT *, unnest([x // 2, (x + 1) // 2]) AS window_x FROM in_rows
), maxima AS (
    SELECT capture_id, branch, channels, height, width, channel, window_y, window_x, max(v) AS v
    FROM in_windows
    WHERE 2 * window_y < height AND 2 * window_x < width
    GROUP BY ALL
)
SELECT capture_id, branch, channels,
       (max(window_y) + 1)::INT AS height, (max(window_x) + 1)::INT AS width,
       list(v ORDER BY channel, window_y, window_x) AS data
FROM maxima
GROUP BY capture_id, branch, channels
