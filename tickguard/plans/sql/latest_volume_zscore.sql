with bars as ({price_minutely}),
usable as (select * from bars where volume is not null and not isnan(volume)),
ordered as (
    select *, row_number() over (partition by asset_id order by minute desc, market_id desc) as rn from usable
),
stats as (
    select asset_id, count(*) as k, avg(volume) as mu, stddev_pop(volume) as sigma
    from ordered where rn > 1 group by asset_id
),
scored as (
    select o.market_id, o.asset_id, o.minute, o.volume, s.k, s.mu, s.sigma
    from ordered o join stats s on s.asset_id = o.asset_id where o.rn = 1
)
select market_id, asset_id, minute, 'volume_zscore' as rule,
       round(((volume - mu) / sigma) * 100) / 100 + 0.0 as score,
       'volume ' || cast(round(cast(cast(volume as varchar) as decimal(38,20)), 0) as decimal(38,0))::varchar || ' is ' || cast(round(cast(cast(((volume - mu) / sigma) as varchar) as decimal(38,20)), 1) as decimal(38,1))::varchar
           || 'σ above mean ' || cast(round(cast(cast(mu as varchar) as decimal(38,20)), 0) as decimal(38,0))::varchar as detail
from scored where k >= 5 and sigma > 0 and (volume - mu) / sigma >= 3.0
