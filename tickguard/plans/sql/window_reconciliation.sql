with b as ({price_range_flags}),
st as (select distinct asset_id, market_id, window_start from lake_flagged),
bt as (select distinct asset_id, market_id, window_start from b)
select coalesce(st.asset_id, bt.asset_id) as asset_id,
       coalesce(st.market_id, bt.market_id) as market_id,
       coalesce(st.window_start, bt.window_start) as window_start,
       st.asset_id is not null as in_stream,
       bt.asset_id is not null as in_batch,
       case when st.asset_id is not null and bt.asset_id is not null then 'BOTH'
            when st.asset_id is not null then 'STREAM_ONLY' else 'BATCH_ONLY' end as status
from st full outer join bt
  on st.asset_id = bt.asset_id and st.market_id = bt.market_id and st.window_start = bt.window_start
