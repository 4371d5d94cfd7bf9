-- The absolute value of each term's signed MurmurHash3 (x86, 32 bits, seed 0).
with bytes as (
    select term, strlen(term) as n, hex(term) || '00000000' as digits, 4294967296::hugeint as m
    from (select distinct term from runs)
),
blocks as (
    select *, [('0x' || digits[i + 6:i + 7] || digits[i + 4:i + 5] || digits[i + 2:i + 3]
                || digits[i:i + 1])::bigint::hugeint * 3432918353 % m
               for i in generate_series(1, 2 * n + 1, 8)] as raw
    from bytes
),
scrambled as (
    select *, [((k << 15) % m + (k >> 17)) * 461845907 % m for k in raw] as mixed from blocks
),
absorbed as (
    select *, list_reduce(
        [0::hugeint] || mixed[1:n // 4],
        lambda h, k: (((xor(h, k) << 13) % 4294967296 + (xor(h, k) >> 19)) * 5 + 3864292196)
                     % 4294967296) as state
    from scrambled
),
finished as (
    select term, m, xor(xor(state, mixed[-1]), n::hugeint) as a,
           xor(a, a >> 16) * 2246822507 % m as b,
           xor(b, b >> 13) * 3266489909 % m as c,
           xor(c, c >> 16) as unsigned
    from absorbed
)
select term, least(unsigned, m - unsigned)::bigint as code from finished
