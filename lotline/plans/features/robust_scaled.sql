-- `targets`, robust-scaled by `training`; the caller defines both as cleaned rows.
SELECT targets.* REPLACE (
    (bed - c[1]) / d[1] AS bed, (bath - c[2]) / d[2] AS bath,
    (acre_lot - c[3]) / d[3] AS acre_lot, (house_size - c[4]) / d[4] AS house_size,
    (latitude - c[5]) / d[5] AS latitude, (longitude - c[6]) / d[6] AS longitude)
FROM targets, (
    SELECT list(q50 ORDER BY position) AS c, list(divisor ORDER BY position) AS d
    FROM {{scaler_statistics}}
)
