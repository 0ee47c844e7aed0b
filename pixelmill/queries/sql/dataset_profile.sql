SELECT split, label, class_name, count(*) AS n_images,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS split_share
FROM images LEFT JOIN class_names USING (label)
GROUP BY split, label, class_name
