SELECT *, (pos // (height * width))::INT AS channel
FROM (SELECT * EXCLUDE (data), unnest(range(len(data))) AS pos, unnest(data) AS v FROM valid_maps)
