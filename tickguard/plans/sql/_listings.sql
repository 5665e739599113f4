with m as (
    select listing_id, fetched_at, try_cast(payload as json) as j from market_meta
),
k as (
    select listing_id, fetched_at, j, unnest(['clobTokenIds', 'conditionId']) as given, unnest(['clob_token_ids', 'condition_id']) as other from m
),
p as (
    select *, json_extract(j, '$.' || given) as v from k
),
chosen as (
    select listing_id, fetched_at, j, given,
           case when v is null or json_type(v) = 'NULL' or v ->> '$' = '' or (json_type(v) = 'ARRAY' and json_array_length(v) = 0)
                then json_extract(j, '$.' || other) else v end as v
    from p
)
select t.listing_id, t.fetched_at, c.v ->> '$' as market_id, t.j ->> '$.question' as question,
       coalesce(json_type(t.j, '$.closed') = 'BOOLEAN' and (t.j ->> '$.closed') = 'true', false) as closed,
       case when json_type(t.v) = 'VARCHAR' then try_cast(t.v ->> '$' as json) else t.v end as tokens
from chosen t join chosen c using (listing_id)
where t.given = 'clobTokenIds' and c.given = 'conditionId'
