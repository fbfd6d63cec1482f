SELECT listing_id, listed_price, imputed.price
FROM {{parsed_listings}} JOIN {{impute_group_median}} imputed USING (listing_id)
