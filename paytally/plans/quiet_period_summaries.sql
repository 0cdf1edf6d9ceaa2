-- One cumulative summary per burst (gap 10 s, exactly 10 s continues a burst),
-- with the six-digit id 100000 + md5(customerId:paymentType:useTime) mod 899999.
WITH r AS (
  SELECT *,
         count(*) OVER w AS useTime,
         sum(totalAmount) OVER w AS cum,
         lead(record_ts) OVER (PARTITION BY customerId, paymentType
                               ORDER BY record_ts, src_partition, src_offset, pos) AS next_ts
  FROM (SELECT DISTINCT * FROM payment_rows)
  WINDOW w AS (PARTITION BY customerId, paymentType
               ORDER BY record_ts, src_partition, src_offset, pos
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT CAST(100000 + ('0x' || substr(md5(concat_ws(':', customerId, paymentType, useTime)), 1, 8))::BIGINT % 899999 AS VARCHAR) AS customerPaymentId,
       customerId, brandID, paymentType, transactionTypeId,
       useTime::BIGINT AS useTime,
       CAST(cum AS DECIMAL(28,2)) AS totalAmount,
       record_ts + INTERVAL 10 SECOND AS emit_ts
FROM r
WHERE next_ts IS NULL OR next_ts - record_ts > INTERVAL 10 SECOND
