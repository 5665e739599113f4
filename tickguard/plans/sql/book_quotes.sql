with books as (
    select frame_id, msg_pos, market as market_id, msg ->> '$.asset_id' as asset_id, event_ts,
           case when json_type(msg, '$.bids') = 'ARRAY' and json_array_length(msg, '$.bids') > 0 then msg -> '$.bids' else msg -> '$.buys' end as bids,
           case when json_type(msg, '$.asks') = 'ARRAY' and json_array_length(msg, '$.asks') > 0 then msg -> '$.asks' else msg -> '$.sells' end as asks
    from ({_frame_messages}) where kind = 'book'
),
sides as (
    select frame_id, msg_pos, 'bid' as side, unnest(json_extract(bids, '$[*]')) as level from books
    union all
    select frame_id, msg_pos, 'ask', unnest(json_extract(asks, '$[*]')) from books
),
levels as (
    select frame_id, msg_pos, side, try_cast(level ->> '$.price' as double) as price, coalesce(try_cast(level ->> '$.size' as double), 0) as size from sides
),
best as (
    select frame_id, msg_pos, max(price) filter (side = 'bid') as best_bid, min(price) filter (side = 'ask') as best_ask,
           sum(size) filter (side = 'bid') as bid_depth, sum(size) filter (side = 'ask') as ask_depth
    from levels where price is not null group by frame_id, msg_pos
)
select frame_id, msg_pos, market_id, asset_id, event_ts, best_bid, best_ask,
       round((best_ask - best_bid) * 10000) / 10000 + 0.0 as spread, coalesce(bid_depth, 0) as bid_depth, coalesce(ask_depth, 0) as ask_depth
from books left join best using (frame_id, msg_pos)
