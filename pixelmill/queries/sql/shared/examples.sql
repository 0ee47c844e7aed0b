SELECT *
FROM valid_images
WHERE height = 32 AND width = 32 AND label BETWEEN 0 AND 9 AND split IN ('train', 'test')
