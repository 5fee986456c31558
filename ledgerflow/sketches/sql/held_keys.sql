SELECT operation_id, transaction_dt FROM dds_operations
