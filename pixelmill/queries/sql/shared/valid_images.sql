SELECT image_id, split, label, image.height AS height, image.width AS width, image.data AS data
FROM images
WHERE image.channels = 3 AND image.height >= 8 AND image.width >= 8
  AND len(image.data) = 3::HUGEINT * image.height * image.width
  AND len(list_filter(image.data, lambda v: v BETWEEN 0 AND 255)) = len(image.data)
