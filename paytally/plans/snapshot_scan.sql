-- Every store entry as stored: the two integers of its key and the document text.
SELECT TRY_CAST(regexp_extract(entry_key, '^\((-?[0-9]+),(-?[0-9]+)\)$', 1) AS INTEGER) AS customerId,
       TRY_CAST(regexp_extract(entry_key, '^\((-?[0-9]+),(-?[0-9]+)\)$', 2) AS INTEGER) AS paymentType,
       doc
FROM stored_summaries
