SELECT unnest(['loaded', 'kept', 'train', 'test']) AS stage,
    unnest([n_loaded, n_kept, n_train, n_test]) AS n_rows
FROM {{run_counts}}
