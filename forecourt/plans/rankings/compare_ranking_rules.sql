WITH compact AS (
    SELECT
        state,
        product,
        station,
        avg(price) AS mean,
        row_number() OVER (PARTITION BY state, product ORDER BY sum(fine) // count(*) DESC, station NULLS LAST) AS rank
    FROM prices
    GROUP BY state, product, station
    QUALIFY rank <= 3
),
detailed AS (
    SELECT
        state,
        product,
        station,
        ((sum(dot_price) * 10000)::HUGEINT // count(*) * 0.0001)::DECIMAL(12, 2) AS mean,
        row_number() OVER (PARTITION BY state, product ORDER BY mean DESC, station NULLS LAST) AS rank
    FROM records
    WHERE dot_price IS NOT NULL
    GROUP BY state, product, station
    QUALIFY rank <= 3
)
SELECT
    coalesce(c.state, d.state) AS state,
    coalesce(c.product, d.product) AS product,
    coalesce(c.rank, d.rank)::INT AS rank,
    c.station AS compact_station,
    c.mean AS compact_mean,
    d.station AS detailed_station,
    d.mean AS detailed_mean,
    c.rank IS NOT NULL AND d.rank IS NOT NULL AND c.station IS NOT DISTINCT FROM d.station AS same_station
FROM compact AS c
FULL JOIN detailed AS d
    ON c.state IS NOT DISTINCT FROM d.state AND c.product IS NOT DISTINCT FROM d.product AND c.rank = d.rank
