WITH donors AS {{located_listings}}, homes AS (SELECT * FROM donors)
SELECT * FROM {{filled_listings}}
