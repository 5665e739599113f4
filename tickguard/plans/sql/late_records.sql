with d as ({decode_events}),
g as ({stream_reject_reasons}),
v as (
    select d.record_id, t.broker_ts, d.source, d.event_type, d.event_id, d.event_ts, d.market_id, d.asset_id,
           d.outcome, d.price, d.size, d.side
    from d join g on g.record_id = d.record_id join event_topic t on t.record_id = d.record_id
    where g.reject_reason is null
),
w as (
    select *, max(event_ts) over (order by record_id rows between unbounded preceding and 1 preceding) as running
    from v
)
select record_id, broker_ts, source, event_type, event_id, event_ts, market_id, asset_id, outcome, price, size, side,
       running - interval 120 second as watermark,
       (epoch_us(running) - epoch_us(event_ts)) / 1000000.0 as behind_seconds,
       (time_bucket(interval 30 second, event_ts) + interval 30 second <= running - interval 120 second)::int
       + (time_bucket(interval 30 second, event_ts) + interval 60 second <= running - interval 120 second)::int as missed_windows
from w where time_bucket(interval 30 second, event_ts) + interval 30 second <= running - interval 120 second
