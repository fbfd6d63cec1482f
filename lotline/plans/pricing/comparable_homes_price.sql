WITH homes AS (
    SELECT * FROM {{parsed_listings}}
    WHERE COLUMNS(['zip_code', 'bed', 'bath', 'house_size']) IS NOT NULL
), ranked AS (
    SELECT home.listing_id, other.listing_id AS other_id, other.price,
        row_number() OVER (PARTITION BY home.listing_id
            ORDER BY abs(other.house_size - home.house_size), other.listing_id) AS nearness
    FROM homes home
    LEFT JOIN (SELECT * FROM homes WHERE price IS NOT NULL) other
        ON (other.zip_code, other.bed, other.bath) = (home.zip_code, home.bed, home.bath)
        AND other.listing_id <> home.listing_id
    QUALIFY nearness <= 5
)
SELECT listing_id, count(other_id)::INTEGER AS n_comparables,
    min_by(other_id, nearness) AS nearest_listing_id, median(price) AS estimated_price
FROM ranked
GROUP BY listing_id
