-- with: valid_images, pixels, means, head_scores
SELECT image_id, unnest(range(10))::INT AS class_index, unnest(logits) AS logit
FROM head_scores
