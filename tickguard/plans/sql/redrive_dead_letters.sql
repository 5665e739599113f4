with letters as (
    select row_number() over () as record_id, * from lake_dlq
),
event_topic as (
    select record_id * 1000 as record_id, raw_json as record_value from letters where coalesce(json_type(try_cast(raw_json as json)) <> 'ARRAY', true)
    union all
    select record_id * 1000 + pos, json_extract(raw_json, '$[' || pos || ']')::varchar
    from (select *, unnest(range(json_array_length(raw_json)::bigint)) as pos from letters where json_type(try_cast(raw_json as json)) = 'ARRAY')
),
decoded as ({decode_events}),
repaired as (
    select d.* replace (
               coalesce(price, try_cast(try_cast(d.raw_json as json) ->> '$.price' as double)) as price,
               coalesce(size, try_cast(try_cast(d.raw_json as json) ->> '$.size' as double)) as size,
               coalesce(event_ts, l.rejected_at) as event_ts),
           l.raw_json as letter, l.reject_reason, l.rejected_at, (d.record_id % 1000)::int as record_pos
    from decoded d join letters l on d.record_id // 1000 = l.record_id
),
judged as (
    select *, case when event_id is null or length(event_id) < 6 then 'bad event_id'
                   when event_type not in ('trade', 'quote', 'book') then 'bad event_type'
                   when market_id is null or trim(market_id, ' ') = '' then 'blank market_id'
                   when asset_id is null or trim(asset_id, ' ') = '' then 'blank asset_id'
                   when price is null or not price between 0 and 1 then 'price outside [0,1]'
                   when size < 0 then 'negative size' end as new_reason
    from repaired
)
select letter as raw_json, record_pos, reject_reason, rejected_at, new_reason,
       case when new_reason is null then event_ts end as event_ts,
       case when new_reason is null then price end as price, case when new_reason is null then size end as size
from judged
