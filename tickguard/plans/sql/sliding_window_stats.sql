with ev as (
    select *, (epoch_us(event_ts) // 30000000) * 30000000 as s0 from lake_valid
),
w as (
    select ev.*, s from ev, unnest([s0, s0 - 30000000]) as u(s)
)
select asset_id, market_id,
       to_timestamp(s // 1000000) as window_start,
       to_timestamp((s + 60000000) // 1000000) as window_end,
       max(price) - min(price) as price_range,
       sum(case when event_type = 'trade' then size else 0.0 end) as volume,
       count(*)::bigint as tick_count
from w group by asset_id, market_id, s
