-- Each payment with its key's cumulative count and sum up to and including it.
SELECT src_partition, src_offset, pos, customerId, paymentType, record_ts,
       count(*) OVER w AS useTime,
       CAST(sum(totalAmount) OVER w AS DECIMAL(28,2)) AS totalAmount
FROM (SELECT DISTINCT * FROM payment_rows)
WINDOW w AS (PARTITION BY customerId, paymentType
             ORDER BY record_ts, src_partition, src_offset, pos
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
