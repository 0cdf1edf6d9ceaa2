-- Quiet-period summaries (gap 10 s) continuing each key from its stored opening totals.
WITH s AS (
  SELECT TRY_CAST(json_extract_string(doc, '$.customerId') AS INTEGER) AS customerId,
         TRY_CAST(json_extract_string(doc, '$.paymentType') AS INTEGER) AS paymentType,
         TRY_CAST(json_extract_string(doc, '$.useTime') AS BIGINT) AS useTime,
         TRY_CAST(json_extract_string(doc, '$.totalAmount') AS DECIMAL(28,2)) AS totalAmount,
         TRY_CAST(regexp_extract(entry_key, '^\((-?[0-9]+),(-?[0-9]+)\)$', 1) AS INTEGER) AS k_customer,
         TRY_CAST(regexp_extract(entry_key, '^\((-?[0-9]+),(-?[0-9]+)\)$', 2) AS INTEGER) AS k_type
  FROM stored_summaries
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
),
opening AS (
  SELECT customerId, paymentType, useTime AS open_n, totalAmount AS open_amount FROM s
  WHERE customerId = k_customer AND paymentType = k_type AND useTime IS NOT NULL AND totalAmount IS NOT NULL
),
r AS (
  SELECT *,
         count(*) OVER w AS n,
         sum(totalAmount) OVER w AS cum,
         lead(record_ts) OVER (PARTITION BY customerId, paymentType
                               ORDER BY record_ts, src_partition, src_offset, pos) AS next_ts
  FROM (SELECT DISTINCT * FROM payment_rows)
  WINDOW w AS (PARTITION BY customerId, paymentType
               ORDER BY record_ts, src_partition, src_offset, pos
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
c AS (
  SELECT r.*, (r.n + coalesce(o.open_n, 0))::BIGINT AS useTime,
         CAST(r.cum + coalesce(o.open_amount, 0) AS DECIMAL(28,2)) AS total
  FROM r LEFT JOIN opening o USING (customerId, paymentType)
  WHERE next_ts IS NULL OR next_ts - record_ts > INTERVAL 10 SECOND
)
SELECT CAST(100000 + ('0x' || substr(md5(concat_ws(':', customerId, paymentType, useTime)), 1, 8))::BIGINT % 899999 AS VARCHAR) AS customerPaymentId,
       customerId, brandID, paymentType, transactionTypeId, useTime,
       total AS totalAmount,
       record_ts + INTERVAL 10 SECOND AS emit_ts
FROM c
