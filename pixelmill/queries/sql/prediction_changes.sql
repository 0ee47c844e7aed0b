-- with: scored, judged
WITH neighbours AS (
    SELECT *, lag(epoch) OVER (PARTITION BY run_id ORDER BY epoch) AS previous_epoch
    FROM (SELECT DISTINCT run_id, epoch FROM judged)
    QUALIFY previous_epoch IS NOT NULL
)
SELECT neighbours.run_id, neighbours.epoch, previous_epoch,
       count(earlier.image_id) AS n,
       count(*) FILTER (later.prediction <> earlier.prediction) AS n_changed,
       count(*) FILTER (later.correct AND NOT earlier.correct) AS n_gained,
       count(*) FILTER (earlier.correct AND NOT later.correct) AS n_lost
FROM neighbours
JOIN judged AS later ON later.run_id = neighbours.run_id AND later.epoch = neighbours.epoch
LEFT JOIN judged AS earlier
    ON earlier.run_id = later.run_id AND earlier.epoch = previous_epoch
   AND earlier.image_id = later.image_id
GROUP BY ALL
