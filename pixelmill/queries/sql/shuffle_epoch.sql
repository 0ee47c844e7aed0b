-- with: valid_images, examples
SELECT epoch, image_id, label,
       row_number() OVER (
           PARTITION BY epoch
           ORDER BY md5(concat_ws(':', 42, epoch, image_id, 'shuffle'))[:15], image_id
       ) - 1 AS position
FROM (SELECT unnest([0, 1]) AS epoch, image_id, label FROM examples WHERE split = 'train')
