SELECT DISTINCT capture_id, branch, run_id, block_no, batch_id, gate,
       tensor.channels AS channels, tensor.height AS height, tensor.width AS width,
       tensor.data AS data
FROM branch_maps
WHERE tensor.channels > 0 AND tensor.height > 0 AND tensor.width > 0
  AND len(tensor.data) = tensor.channels::HUGEINT * tensor.height * tensor.width
  AND len(list_filter(tensor.data, lambda v: isfinite(v))) = len(tensor.data)
