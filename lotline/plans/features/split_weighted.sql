SELECT listing_id,
    if(draw + 9223372036854775808 < 18446744073709551616 // 5, 'test', 'train') AS split
FROM {{split_draws}}
