-- with: valid_images, pixels, means
SELECT image_id, branch,
       1 / (1 + exp(-list_dot_product(weight[3 * branch + 1 : 3 * branch + 3], means)
                    - bias[branch + 1])) AS gate
FROM (
    SELECT *, unnest([0, 1, 2]) AS branch,
           (SELECT data FROM model_params
            WHERE model_name = 'full' AND param_name = 'block1.gate.weight') AS weight,
           (SELECT data FROM model_params
            WHERE model_name = 'full' AND param_name = 'block1.gate.bias') AS bias
    FROM means
)
