-- with: valid_maps
SELECT capture_id, branch, channels, height, width,
       list_transform(data, lambda v: greatest(v, 0)) AS data
FROM valid_maps
