SELECT listing_id,
    if(row_number() OVER (ORDER BY draw) <= (count(*) OVER () + 4) // 5, 'test', 'train') AS split
FROM {{split_draws}}
