select frame_id, msg_pos, ev_pos,
       left(sha1(coalesce(asset, 'None') || '|' || coalesce(ts_raw, 'None') || '|'
                 || case when kind = 'book' then 'book' else coalesce(raw_price, 'None') end
                 || case when kind = 'last_trade_price' then '|' || coalesce(size_t, 'None') else '' end), 16)
           as event_id
from ({_frame_events})
