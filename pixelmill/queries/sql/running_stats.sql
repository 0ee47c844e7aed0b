-- with: valid_maps, map_cells
SELECT run_id, block_no, branch, channel, batch_id,
       row_number() OVER series AS batches_seen,
       list_reduce(list(mean) OVER series, lambda r, s: 0.9 * r + 0.1 * s, 0::DOUBLE) AS running_mean,
       list_reduce(list(var) OVER series, lambda r, s: 0.9 * r + 0.1 * s, 1::DOUBLE) AS running_var
FROM (
    SELECT run_id, block_no, branch, channel, batch_id, avg(v) AS mean, var_samp(v) AS var
    FROM map_cells
    GROUP BY ALL
    HAVING count(*) > 1
)
WINDOW series AS (PARTITION BY run_id, block_no, branch, channel ORDER BY batch_id)
