-- Each distinct payment with its key's stored opening count and total (0 when not stored).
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
  SELECT customerId, paymentType, useTime, totalAmount FROM s
  WHERE customerId = k_customer AND paymentType = k_type AND useTime IS NOT NULL AND totalAmount IS NOT NULL
)
SELECT p.src_partition, p.src_offset, p.pos, p.customerId, p.paymentType,
       coalesce(o.useTime, 0)::BIGINT AS opening_use_time,
       CAST(coalesce(o.totalAmount, 0) AS DECIMAL(28,2)) AS opening_total
FROM (SELECT DISTINCT * FROM payment_rows) p
LEFT JOIN opening o USING (customerId, paymentType)
