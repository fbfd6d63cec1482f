SELECT listing_id, coalesce(bed, 0) AS bed, coalesce(bath, 0) AS bath FROM {{parsed_listings}}
