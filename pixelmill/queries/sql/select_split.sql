SELECT image_id, label, image.channels AS channels, image.height AS height, image.width AS width
FROM images
WHERE split = 'test'
