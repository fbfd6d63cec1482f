WITH training AS {{clean_listings}}
SELECT feature, n_values, q25, q50, q75, divisor FROM {{scaler_statistics}}
