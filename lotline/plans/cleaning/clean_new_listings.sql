WITH donors AS {{located_listings}},
arrivals AS (
    SELECT * FROM {{latest_changes}} ANTI JOIN listings USING (listing_id)
    WHERE change_type <> 'remove'
),
homes AS (WITH listings AS (SELECT * FROM arrivals) SELECT * FROM {{located_listings}})
SELECT * FROM {{filled_listings}}
