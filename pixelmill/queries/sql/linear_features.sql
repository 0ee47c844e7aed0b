SELECT vec_id, unit,
       list_dot_product(weight[64 * unit + 1 : 64 * unit + 64], embedding::DOUBLE[])
           + bias[unit + 1] AS value
FROM (
    SELECT vec_id, embedding, unnest([0, 1, 2]) AS unit,
           (SELECT data FROM model_params
            WHERE model_name = 'full' AND param_name = 'block3.gate.weight') AS weight,
           (SELECT data FROM model_params
            WHERE model_name = 'full' AND param_name = 'block3.gate.bias') AS bias
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda v: isfinite(v))) = 64
)
