-- Each burst (gap 10 s) with its own count and sum, start, end and emit time.
WITH p AS (SELECT DISTINCT * FROM payment_rows),
m AS (
  SELECT *,
         lag(record_ts) OVER w AS prev_ts
  FROM p
  WINDOW w AS (PARTITION BY customerId, paymentType ORDER BY record_ts, src_partition, src_offset, pos)
),
b AS (
  SELECT *,
         sum(CASE WHEN prev_ts IS NULL OR record_ts - prev_ts > INTERVAL 10 SECOND THEN 1 ELSE 0 END)
           OVER (PARTITION BY customerId, paymentType ORDER BY record_ts, src_partition, src_offset, pos
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
  FROM m
)
SELECT customerId, paymentType,
       min(record_ts) AS burst_start, max(record_ts) AS burst_end,
       count(*)::BIGINT AS payments,
       CAST(sum(totalAmount) AS DECIMAL(28,2)) AS amount,
       max(record_ts) + INTERVAL 10 SECOND AS emit_ts
FROM b
GROUP BY customerId, paymentType, burst
