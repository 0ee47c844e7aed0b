-- with: scored, judged
SELECT run_id, epoch, count(correct) AS n_judged, count(*) FILTER (correct) AS n_correct,
       count(*) - count(correct) AS n_skipped
FROM scored LEFT JOIN judged USING (run_id, epoch, image_id)
GROUP BY run_id, epoch
