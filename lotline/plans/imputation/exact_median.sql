WITH located AS {{located_listings}}
SELECT 'price' AS column_name, count(price) AS n_donors, median(price) AS median_value FROM located
UNION ALL
SELECT 'acre_lot', count(acre_lot), median(acre_lot) FROM located WHERE is_kept AND is_sold = 1
