SELECT unnest(['parquet', 'csv']) AS file_format, * FROM {{unscaled_vectors}}
