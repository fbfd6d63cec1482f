SELECT prepared.* REPLACE (imputed.price AS price)
FROM {{prepare_flat}} prepared JOIN {{impute_global_median}} imputed USING (listing_id)
