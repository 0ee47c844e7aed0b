-- with: scored, judged
SELECT source_id, count(*) AS n, count(DISTINCT image_id) AS n_images,
       count(DISTINCT run_id) AS n_runs, count(*) FILTER (correct) AS n_correct,
       n_correct / n AS accuracy
FROM (SELECT * FROM judged QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id))
JOIN images USING (image_id)
WHERE source_id IS NOT NULL
GROUP BY source_id
