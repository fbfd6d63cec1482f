-- The statistics of both scalers over `training`, which the caller defines as cleaned rows.
SELECT feature, position, count(value) AS n_values,
    quantile_cont(value, 0.25) AS q25, median(value) AS q50, quantile_cont(value, 0.75) AS q75,
    if(q75 = q25, 1, q75 - q25) AS divisor,
    if(min(value) < max(value), stddev_samp(value), 0) AS deviation
FROM (VALUES (1, 'bed'), (2, 'bath'), (3, 'acre_lot'), (4, 'house_size'), (5, 'latitude'),
             (6, 'longitude')) features(position, feature)
LEFT JOIN (
    SELECT unnest(range(1, 7)) AS position,
        unnest([bed, bath, acre_lot, house_size, latitude, longitude]) AS value
    FROM training
) USING (position)
GROUP BY feature, position
