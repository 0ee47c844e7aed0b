-- with: valid_maps, map_cells, norm_cells
SELECT capture_id, branch, channels, height, width,
       list(gamma * (v - mean) / sqrt(var + 0.00001) + beta ORDER BY pos) AS data
FROM norm_cells
JOIN (
    SELECT run_id, block_no, branch, batch_id, channel, avg(v) AS mean, var_pop(v) AS var
    FROM norm_cells
    GROUP BY ALL
    HAVING count(*) > 1
) USING (run_id, block_no, branch, batch_id, channel)
GROUP BY capture_id, branch, channels, height, width
