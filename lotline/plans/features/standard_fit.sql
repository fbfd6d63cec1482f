WITH training AS {{clean_listings}}
SELECT feature, n_values, deviation FROM {{scaler_statistics}}
