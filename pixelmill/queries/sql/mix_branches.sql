-- with: valid_maps, map_cells
SELECT capture_id, channels, height, width, list(v ORDER BY pos) AS data
FROM (
    SELECT capture_id, channels, height, width, pos, sum(gate * v ORDER BY branch) AS v
    FROM map_cells
    WHERE branch IN (0, 1, 2) AND isfinite(gate)
    GROUP BY capture_id, channels, height, width, pos
    HAVING count(*) = 3
)
GROUP BY capture_id, channels, height, width
