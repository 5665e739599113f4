with m as ({_frame_messages}),
single as (
    select frame_id, msg_pos, 0 as ev_pos, kind, ts_raw, market, event_ts, msg as src, levels from m
    where kind in ('last_trade_price', 'book')
),
quotes as (
    select frame_id, msg_pos, pos::int as ev_pos, kind, ts_raw, market, event_ts,
           json_extract(changes, '$[' || pos || ']') as src, null::json as levels
    from (select *, unnest(range(json_array_length(changes)::bigint)) as pos
          from m where kind = 'price_change' and json_type(changes) = 'ARRAY')
),
e as (
    select *,
           json_extract_string(src, '$.asset_id') as asset,
           json_extract_string(src, '$.outcome') as outcome_t,
           case when kind = 'book' then json_extract_string(levels, '$[0].price')
                else json_extract_string(src, '$.price') end as price_t,
           json_extract_string(src, '$.price') as raw_price,
           json_extract_string(src, '$.size') as size_t,
           json_extract_string(src, '$.side') as side_t
    from (select * from single union all select * from quotes)
)
select frame_id, msg_pos, ev_pos, kind, ts_raw, market, event_ts, asset, outcome_t, price_t, raw_price, size_t, side_t
from e
