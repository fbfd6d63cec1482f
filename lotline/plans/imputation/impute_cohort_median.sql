SELECT listing_id, is_sold,
    coalesce(l.acre_lot, median(l.acre_lot) FILTER (is_sold = 1) OVER ()) AS acre_lot,
    l.acre_lot IS NULL AS lot_imputed
FROM {{located_listings}} l
WHERE is_kept
