SELECT listing_id, prev_sold_date, is_sold FROM {{parsed_listings}}
