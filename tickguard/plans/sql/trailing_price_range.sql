with t as (
    select asset_id, event_ts, event_id,
           count(*) over w as n,
           max(price) over w - min(price) over w as rng
    from lake_valid
    window w as (partition by asset_id order by event_ts
                 range between interval 60 second preceding and current row)
)
select asset_id, event_ts, event_id, 'price_range' as rule, round(rng * 10000) / 10000 + 0.0 as score,
       'price moved ' || cast(round(cast(cast(rng as varchar) as decimal(38,20)), 3) as decimal(38,3))::varchar || ' in 60s' as detail
from t where n >= 2 and rng >= 0.15
