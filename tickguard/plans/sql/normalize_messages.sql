with e as ({_frame_events}),
ids as ({event_ids})
select e.frame_id, e.msg_pos, e.ev_pos, 'ws_market' as source,
       case e.kind when 'last_trade_price' then 'trade' when 'price_change' then 'quote' else 'book' end as event_type,
       ids.event_id, e.event_ts, e.market as market_id, e.asset as asset_id, e.outcome_t as outcome,
       case when regexp_matches(e.price_t, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
            then try_cast(trim(e.price_t) as double) end as price,
       case when e.kind <> 'book' and regexp_matches(e.size_t, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
            then try_cast(trim(e.size_t) as double) end as size,
       case when e.kind <> 'book' then nullif(lower(e.side_t), '') end as side
from e join ids on ids.frame_id = e.frame_id and ids.msg_pos = e.msg_pos and ids.ev_pos = e.ev_pos
