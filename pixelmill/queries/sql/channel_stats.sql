-- with: valid_maps, map_cells
SELECT run_id, block_no, branch, batch_id, channel, count(*) AS n, avg(v) AS mean,
       var_pop(v) AS var_biased, var_samp(v) AS var_unbiased
FROM map_cells
GROUP BY ALL
