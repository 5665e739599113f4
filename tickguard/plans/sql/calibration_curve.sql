with closing as (
    select market_id, min(fetched_at) - interval 24 hours as asked_at from ({_listings}) where closed group by market_id
),
asked as (
    select * from ({refresh_resolutions}) join closing using (market_id)
),
priced as (
    select a.won, (
        select v.price from lake_valid v where v.asset_id = a.asset_id and v.event_ts <= a.asked_at
        order by v.event_ts desc, v.event_id, v.price limit 1
    ) as price
    from asked a
)
select least(9, list_count(list_filter(range(1, 10), lambda b: price >= b / 10)))::int as band,
       count(*)::bigint as n, avg(price) as mean_price, avg(won) as win_rate, avg((price - won) * (price - won)) as brier
from priced where price is not null group by band
