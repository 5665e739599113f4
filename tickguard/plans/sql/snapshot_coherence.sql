with l as ({latest_prices}),
g as (
    select market_id, count(*) as n,
           list_reduce(list(price order by asset_id, price), lambda a, b: a + b) as total
    from l where price is not null group by market_id
)
select market_id, 'coherence' as rule, round((total - 1) * 10000) / 10000 + 0.0 as score,
       'outcomes sum to ' || cast(round(cast(cast(total as varchar) as decimal(38,20)), 3) as decimal(38,3))::varchar || ' (off by ' || (case when (total - 1) >= 0 then '+' else '' end || cast(round(cast(cast((total - 1) as varchar) as decimal(38,20)), 3) as decimal(38,3))::varchar) || ')' as detail
from g where n >= 2 and abs(total - 1) > 0.03
