WITH training AS {{clean_listings}}, targets AS {{clean_new_listings}}
SELECT listing_id,
    [bed, bath, acre_lot, house_size, latitude, longitude,
     is_near_store, is_sold, year_sold, month_sold] AS features,
    price
FROM {{standard_scaled}}
