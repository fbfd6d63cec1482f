-- `targets`, divided by the deviations of `training`; the caller defines both as cleaned rows.
SELECT targets.* REPLACE (
    bed / d[1] AS bed, bath / d[2] AS bath, acre_lot / d[3] AS acre_lot,
    house_size / d[4] AS house_size, latitude / d[5] AS latitude, longitude / d[6] AS longitude,
    is_near_store::DOUBLE AS is_near_store, is_sold::DOUBLE AS is_sold,
    year_sold::DOUBLE AS year_sold, month_sold::DOUBLE AS month_sold)
FROM targets, (
    SELECT list(if(deviation = 0, 'inf'::DOUBLE, deviation) ORDER BY position) AS d
    FROM {{scaler_statistics}}
)
