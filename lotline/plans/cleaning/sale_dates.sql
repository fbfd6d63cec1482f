SELECT listing_id, prev_sold_date, sold_on FROM {{parsed_listings}}
