with d as ({decode_events})
select record_id,
       case when event_id is null or length(event_id) < 6 then 'bad event_id'
            when event_type not in ('trade', 'quote', 'book') then 'bad event_type'
            when event_ts is null then 'unparseable event_ts'
            when market_id is null or length(trim(market_id, ' ')) = 0 then 'blank market_id'
            when asset_id is null or length(trim(asset_id, ' ')) = 0 then 'blank asset_id'
            when price is null or price < 0 or price > 1 then 'price outside [0,1]'
            when size < 0 then 'negative size' end as reject_reason
from d
