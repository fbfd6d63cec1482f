SELECT listing_id, split, bed, bath, acre_lot, house_size, latitude, longitude FROM {{prepare_flat}}
