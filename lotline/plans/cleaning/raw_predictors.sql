SELECT listing_id, bed, bath, acre_lot, house_size, latitude, longitude,
    is_near_store, is_sold, year_sold, month_sold
FROM {{located_listings}}
