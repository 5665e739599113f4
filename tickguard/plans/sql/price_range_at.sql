with latest as (select asset_id, max(event_ts) as ref from lake_valid group by asset_id),
recent as (
    select v.asset_id, v.price from lake_valid v join latest l on l.asset_id = v.asset_id
    where v.event_ts >= l.ref - interval 60 second
),
g as (select asset_id, count(*) as n, max(price) - min(price) as rng from recent group by asset_id)
select asset_id, 'price_range' as rule, round(rng * 10000) / 10000 + 0.0 as score,
       'price moved ' || cast(round(cast(cast(rng as varchar) as decimal(38,20)), 3) as decimal(38,3))::varchar || ' in 60s' as detail
from g where n >= 2 and rng >= 0.15
