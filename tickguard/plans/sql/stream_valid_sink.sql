with d as ({decode_events}),
g as ({stream_reject_reasons})
select d.source, d.event_type, d.event_id, d.event_ts, d.market_id, d.asset_id, d.outcome, d.price, d.size, d.side,
       (d.event_ts AT TIME ZONE 'UTC')::date as event_date
from d join g on g.record_id = d.record_id
where g.reject_reason is null
