SELECT run_id, date_trunc('hour', make_timestamp(epoch_us(logged_at))) AS hour_start,
       count(*) AS n_steps, count(*) FILTER (NOT isfinite(loss)) AS n_diverged,
       sum(n * loss) FILTER (n > 0 AND isfinite(loss))
           / sum(n) FILTER (n > 0 AND isfinite(loss)) AS mean_loss
FROM (SELECT DISTINCT * FROM train_steps WHERE logged_at IS NOT NULL)
GROUP BY run_id, hour_start
