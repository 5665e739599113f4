with d as ({decode_events}),
g as ({stream_reject_reasons}),
v as (
    select t.broker_ts, d.*
    from d join g on g.record_id = d.record_id join event_topic t on t.record_id = d.record_id
    where g.reject_reason is null
),
ev as (
    select *, (epoch_us(event_ts) // 30000000) * 30000000 as s0 from v
),
w as (
    select ev.*, s from ev, unnest([s0, s0 - 30000000]) as u(s)
),
flags as (
    select asset_id, market_id, to_timestamp(s // 1000000) as window_start,
           to_timestamp((s + 60000000) // 1000000) as window_end, max(price) - min(price) as price_range
    from w group by asset_id, market_id, s having max(price) - min(price) >= 0.15
),
closed as (
    select f.*, (select min(v.broker_ts) from v where v.event_ts >= f.window_end + interval 120 second) as closed_at
    from flags f
)
select asset_id, market_id, window_start, window_end, price_range, closed_at,
       (epoch_us(closed_at) - epoch_us(window_end)) / 1000000.0 as latency_seconds
from closed
