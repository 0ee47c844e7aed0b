SELECT image_id,
       CASE WHEN image.data IS NULL THEN 'missing'
            WHEN image.channels IS NULL OR image.height IS NULL OR image.width IS NULL
              OR image.channels <> 3 OR image.height < 8 OR image.width < 8
              OR len(image.data) <> 3::HUGEINT * image.height * image.width THEN 'bad_shape'
            WHEN len(list_filter(image.data, lambda v: v IS NULL OR v < 0 OR v > 255)) > 0
                THEN 'bad_pixel'
            WHEN image.height <> 32 OR image.width <> 32 THEN 'other_size'
            WHEN split IS NULL OR split NOT IN ('train', 'test') THEN 'bad_split'
            WHEN label IS NULL OR label NOT BETWEEN 0 AND 9 THEN 'bad_label'
            ELSE 'ok' END AS status
FROM images
