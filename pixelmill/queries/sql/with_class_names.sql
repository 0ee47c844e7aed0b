SELECT image_id, split, label, class_name
FROM images LEFT JOIN class_names USING (label)
