SELECT operation_id,
       CASE WHEN bool_or(status = 'blocked') THEN 1 WHEN bool_or(status = 'done') THEN 0 END AS outcome
FROM dds_operations GROUP BY operation_id HAVING min(transaction_dt) >= DATE '2022-12-01'
