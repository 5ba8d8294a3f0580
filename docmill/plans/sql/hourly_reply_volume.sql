WITH d AS (SELECT DISTINCT reply_id, backend, requested_at, latency_ms, error FROM model_replies)
SELECT backend, date_trunc('hour', requested_at) AS window_start,
  count(*) AS calls, count(error) AS failed, avg(latency_ms) AS mean_latency_ms
FROM d GROUP BY ALL
