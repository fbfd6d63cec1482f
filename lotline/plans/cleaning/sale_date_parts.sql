SELECT listing_id, is_sold, year_sold, month_sold FROM {{parsed_listings}}
