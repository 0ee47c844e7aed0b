SELECT image_id, means,
       list_transform(range(10), lambda k:
           list_dot_product(weight[3 * k + 1 : 3 * k + 3], means) + bias[k + 1]) AS logits
FROM (
    SELECT *,
           (SELECT data FROM model_params
            WHERE model_name = 'head' AND param_name = 'head.weight') AS weight,
           (SELECT data FROM model_params
            WHERE model_name = 'head' AND param_name = 'head.bias') AS bias
    FROM means
)
