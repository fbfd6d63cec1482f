-- Each kept listing's draw: XXH64 of its id, continued from the hash of the seed 42.
-- The long constants are the primes of XXH64; 18446744073709551616 is 2^64.
SELECT listing_id, if(h < 9223372036854775808, h::HUGEINT, h::HUGEINT - m::HUGEINT) AS draw
FROM (
    SELECT listing_id, 18446744073709551616::UHUGEINT AS m,
        (listing_id::HUGEINT + m::HUGEINT)::UHUGEINT % m * 14029467366897019727::UHUGEINT % m AS a,
        ((a << 31) % m + (a >> 33)) * 11400714785074694791::UHUGEINT % m AS b,
        xor((11570577783400690398::UHUGEINT + 2870177450012600261::UHUGEINT + 8) % m, b) AS c,
        (((c << 27) % m + (c >> 37)) * 11400714785074694791::UHUGEINT
            + 9650029242287828579::UHUGEINT) % m AS d,
        xor(d, d >> 33) * 14029467366897019727::UHUGEINT % m AS e,
        xor(e, e >> 29) * 1609587929392839161::UHUGEINT % m AS f,
        xor(f, f >> 32) AS h
    FROM {{kept_listings}}
)
