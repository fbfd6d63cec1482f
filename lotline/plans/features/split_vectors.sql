SELECT listing_id, split,
    [bed, bath, acre_lot, house_size, latitude, longitude,
     is_near_store, is_sold, year_sold, month_sold] AS features,
    price
FROM {{prepare_vector}}
