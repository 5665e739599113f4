with bars as ({price_minutely}),
g as (
    select market_id, minute, count(*)::bigint as n_outcomes,
           list_reduce(list(last_price order by asset_id, last_price), lambda a, b: a + b) as total
    from bars group by market_id, minute having count(*) >= 2
)
select market_id, minute, n_outcomes,
       round(total * 10000) / 10000 + 0.0 as outcome_sum,
       round((total - 1) * 10000) / 10000 + 0.0 as deviation,
       abs(total - 1) > 0.03 as is_incoherent
from g
