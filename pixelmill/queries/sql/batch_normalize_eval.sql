-- with: valid_maps, map_cells, norm_cells
SELECT capture_id, branch, channels, height, width,
       list(gamma * (v - stored_mean) / sqrt(stored_var + 0.00001) + beta ORDER BY pos) AS data
FROM norm_cells
GROUP BY capture_id, branch, channels, height, width
