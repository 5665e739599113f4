with bars as ({price_minutely}),
usable as (select * from bars where volume is not null and not isnan(volume)),
scored as (
    select market_id, asset_id, minute, volume,
           count(volume) over w as k, avg(volume) over w as mu, stddev_pop(volume) over w as sigma
    from usable
    window w as (partition by asset_id order by minute, market_id rows between unbounded preceding and 1 preceding)
)
select market_id, asset_id, minute, 'volume_zscore' as rule,
       round(((volume - mu) / sigma) * 100) / 100 + 0.0 as score,
       'volume ' || cast(round(cast(cast(volume as varchar) as decimal(38,20)), 0) as decimal(38,0))::varchar || ' is ' || cast(round(cast(cast(((volume - mu) / sigma) as varchar) as decimal(38,20)), 1) as decimal(38,1))::varchar
           || 'σ above mean ' || cast(round(cast(cast(mu as varchar) as decimal(38,20)), 0) as decimal(38,0))::varchar as detail
from scored where k >= 5 and sigma > 0 and (volume - mu) / sigma >= 3.0
