WITH sides AS {{split_exact}},
homes AS (SELECT * FROM sides JOIN {{located_listings}} USING (listing_id)),
donors AS (SELECT * FROM homes WHERE split = 'train'),
targets AS (SELECT * EXCLUDE zip_code FROM sides JOIN {{filled_listings}} USING (listing_id)),
training AS (SELECT * FROM targets WHERE split = 'train')
SELECT * FROM {{robust_scaled}}
