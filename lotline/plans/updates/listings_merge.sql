SELECT listing_id, change_id, price, bed, bath, acre_lot, street, city, state, zip_code,
    house_size, prev_sold_date
FROM (
    SELECT * FROM {{latest_changes}} WHERE change_type <> 'remove'
    UNION ALL BY NAME
    SELECT * FROM listings ANTI JOIN listing_changes USING (listing_id)
)
