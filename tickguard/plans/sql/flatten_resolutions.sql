with m as (
    select listing_id, try_cast(payload as json) as j from market_meta
),
closed as (
    select * from m where json_type(j, '$.closed') = 'BOOLEAN' and json_extract(j, '$.closed')::boolean
),
picked as (
    select listing_id,
           case when json_type(j, '$.clobTokenIds') is not null and json_type(j, '$.clobTokenIds') <> 'NULL'
                     and not (json_type(j, '$.clobTokenIds') = 'VARCHAR' and json_extract_string(j, '$.clobTokenIds') = '')
                     and not (json_type(j, '$.clobTokenIds') = 'ARRAY' and json_array_length(j, '$.clobTokenIds') = 0)
                then json_extract(j, '$.clobTokenIds') else json_extract(j, '$.clob_token_ids') end as tok,
           case when json_type(j, '$.conditionId') is not null and json_type(j, '$.conditionId') <> 'NULL'
                     and not (json_type(j, '$.conditionId') = 'VARCHAR' and json_extract_string(j, '$.conditionId') = '')
                then json_extract_string(j, '$.conditionId') else json_extract_string(j, '$.condition_id') end as market_id,
           json_extract(j, '$.outcomes') as oc,
           json_extract(j, '$.outcomePrices') as op
    from closed
),
decoded as (
    select listing_id, market_id,
           case when json_type(tok) = 'VARCHAR' then try_cast(tok ->> '$' as json) else tok end as ids,
           case when json_type(oc) = 'VARCHAR' then try_cast(oc ->> '$' as json) else oc end as outs,
           case when json_type(op) = 'VARCHAR' then try_cast(op ->> '$' as json) else op end as prices
    from picked
),
exploded as (
    select listing_id, market_id, ids, outs, prices, unnest(range(json_array_length(ids)::bigint)) as pos
    from decoded where json_type(ids) = 'ARRAY'
),
priced as (
    select *, case when json_type(prices) = 'ARRAY'
                   then try_cast(json_extract_string(prices, '$[' || pos || ']') as double) end as price
    from exploded
)
select listing_id, pos::int as token_pos, market_id,
       json_extract_string(ids, '$[' || pos || ']') as asset_id,
       case when json_type(outs) = 'ARRAY' then json_extract_string(outs, '$[' || pos || ']') end as outcome,
       (case when price >= 0.99 and not isnan(price) then 1 else 0 end)::bigint as won
from priced
