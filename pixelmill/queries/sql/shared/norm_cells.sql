SELECT map_cells.*, gamma[channel + 1] AS gamma, beta[channel + 1] AS beta,
       mean[channel + 1] AS stored_mean, var[channel + 1] AS stored_var
FROM map_cells
JOIN (
    SELECT regexp_extract(param_name, '(.*)\.[a-z]+$', 1) AS layer,
           any_value(data) FILTER (param_name LIKE '%.gamma') AS gamma,
           any_value(data) FILTER (param_name LIKE '%.beta') AS beta,
           any_value(data) FILTER (param_name LIKE '%.mean') AS mean,
           any_value(data) FILTER (param_name LIKE '%.var') AS var
    FROM model_params
    WHERE model_name = 'compact'
    GROUP BY layer
) ON layer = 'block' || block_no || '.branch' || branch || '.norm' AND channels = len(gamma)
