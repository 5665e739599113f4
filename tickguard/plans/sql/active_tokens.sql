with m as (
    select listing_id, try_cast(payload as json) as j from market_meta
),
active as (
    select * from m
    where json_type(j, '$.active') = 'BOOLEAN' and json_extract(j, '$.active')::boolean
      and json_type(j, '$.closed') = 'BOOLEAN' and not json_extract(j, '$.closed')::boolean
),
picked as (
    select listing_id,
           case when json_type(j, '$.clobTokenIds') is not null and json_type(j, '$.clobTokenIds') <> 'NULL'
                     and not (json_type(j, '$.clobTokenIds') = 'VARCHAR' and json_extract_string(j, '$.clobTokenIds') = '')
                     and not (json_type(j, '$.clobTokenIds') = 'ARRAY' and json_array_length(j, '$.clobTokenIds') = 0)
                then json_extract(j, '$.clobTokenIds') else json_extract(j, '$.clob_token_ids') end as tok
    from active
),
decoded as (
    select listing_id, case when json_type(tok) = 'VARCHAR' then try_cast(tok ->> '$' as json) else tok end as ids
    from picked
),
exploded as (
    select listing_id, ids, unnest(range(json_array_length(ids)::bigint)) as pos from decoded where json_type(ids) = 'ARRAY'
)
select listing_id, pos::int as token_pos, json_extract_string(ids, '$[' || pos || ']') as asset_id from exploded
