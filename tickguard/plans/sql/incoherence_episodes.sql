with bars as ({price_minutely}),
tokens as (
    select distinct market_id, unnest(json_extract_string(tokens, '$[*]')) as asset_id
    from ({_listings}) where json_type(tokens) = 'ARRAY' and market_id is not null
),
listed as (
    select *, count(*) over (partition by market_id) as n from tokens where asset_id is not null
),
minutes as (
    select distinct market_id, minute from bars semi join listed using (market_id, asset_id)
),
grid as (
    select m.market_id, m.minute, l.asset_id, l.n from minutes m join listed l using (market_id) where l.n >= 2
),
priced as (
    select g.market_id, g.minute, g.asset_id, g.n, b.last_price
    from grid g asof join bars b on g.market_id = b.market_id and g.asset_id = b.asset_id and g.minute >= b.minute
),
sums as (
    select market_id, minute, list_reduce(list(last_price order by asset_id), lambda a, b: a + b) as total
    from priced group by market_id, minute having count(*) = any_value(n)
),
checked as (
    select market_id, minute, round((total - 1) * 10000) / 10000 + 0.0 as deviation from sums
),
marked as (
    select *, abs(deviation) > 0.03 as bad,
           count_if(not (abs(deviation) > 0.03)) over (partition by market_id order by minute) as good_before,
           min(case when abs(deviation) <= 0.03 then minute end)
               over (partition by market_id order by minute rows between current row and unbounded following) as next_good
    from checked
)
select market_id, min(minute) as started_at, any_value(next_good) as ended_at,
       date_diff('minute', min(minute), any_value(next_good)) as lasted_minutes,
       arg_max(deviation, (abs(deviation), -epoch_us(minute))) as peak_deviation
from marked where bad group by market_id, good_before
