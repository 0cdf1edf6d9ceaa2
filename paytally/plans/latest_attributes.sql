-- Brand and transaction type of each key's last payment by record time, then position.
SELECT customerId, paymentType, brandID, transactionTypeId, record_ts AS last_record_ts
FROM (SELECT DISTINCT * FROM payment_rows)
QUALIFY row_number() OVER (PARTITION BY customerId, paymentType
                           ORDER BY record_ts DESC, src_partition DESC, src_offset DESC, pos DESC) = 1
