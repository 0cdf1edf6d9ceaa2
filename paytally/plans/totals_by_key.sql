-- Lifetime count and exact sum per (customerId, paymentType), copies counted once.
SELECT customerId, paymentType,
       count(*)::BIGINT AS useTime,
       CAST(sum(totalAmount) AS DECIMAL(28,2)) AS totalAmount
FROM (SELECT DISTINCT * FROM payment_rows)
GROUP BY customerId, paymentType
