SELECT *, CASE WHEN usable THEN list_position(logits, list_max(logits)) - 1 END AS prediction
FROM (
    SELECT DISTINCT run_id, epoch, image_id, split, label, logits,
           len(logits) = 10 AND len(list_filter(logits, lambda z: isfinite(z))) = 10 AS usable
    FROM eval_logits
)
