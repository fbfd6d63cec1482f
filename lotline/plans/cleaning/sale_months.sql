SELECT listing_id, sold_on, year_sold, month_sold FROM {{parsed_listings}}
