WITH d AS (SELECT DISTINCT * FROM model_replies),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY version_id, line_no, backend ORDER BY attempt DESC, reply_id DESC) AS rn
  FROM d WHERE error IS NULL),
n AS (SELECT version_id, line_no, backend, count(DISTINCT reply_id) AS attempts FROM d GROUP BY ALL)
SELECT r.version_id, r.line_no, r.backend, r.reply_id, r.attempt, n.attempts, r.reply, r.received_at
FROM ranked r JOIN n USING (version_id, line_no, backend) WHERE rn = 1
