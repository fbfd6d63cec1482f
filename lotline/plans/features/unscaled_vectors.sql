-- Every cleaned listing's ten predictors as a list, gaps included.
SELECT listing_id,
    [bed, bath, acre_lot, house_size, latitude, longitude,
     is_near_store, is_sold, year_sold, month_sold] AS features,
    price
FROM {{clean_listings}}
