SELECT listing_id, sold_on AS sale_date,
    if(sold_on IS NOT NULL
           AND row_number() OVER (ORDER BY sold_on DESC NULLS LAST, listing_id DESC)
               <= (count(*) OVER () + 4) // 5,
       'test', 'train') AS split
FROM {{located_listings}}
WHERE is_kept
