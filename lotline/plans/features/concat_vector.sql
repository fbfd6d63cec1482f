SELECT listing_id, features[:6] AS measurements, features FROM {{unscaled_vectors}}
