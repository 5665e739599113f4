with f as (
    select frame_id, received_at, try_cast(raw as json) as j from ws_frames
),
m as (
    select frame_id, received_at, 0 as msg_pos, j as msg from f
    where j is not null and json_type(j) <> 'ARRAY'
    union all
    select frame_id, received_at, pos::int as msg_pos, json_extract(j, '$[' || pos || ']') as msg
    from (select frame_id, received_at, j, unnest(range(json_array_length(j)::bigint)) as pos
          from f where json_type(j) = 'ARRAY')
),
k as (
    select frame_id, received_at, msg_pos, msg,
           json_extract_string(msg, '$.event_type') as kind,
           json_extract_string(msg, '$.timestamp') as ts_raw,
           coalesce(nullif(json_extract_string(msg, '$.market'), ''), json_extract_string(msg, '$.condition_id'))
               as market,
           case when json_exists(msg, '$.price_changes') then json_extract(msg, '$.price_changes')
                else json_extract(msg, '$.changes') end as changes,
           case when json_type(msg, '$.bids') = 'ARRAY' and json_array_length(msg, '$.bids') > 0
                then json_extract(msg, '$.bids') else json_extract(msg, '$.buys') end as levels
    from m
),
t as (
    select *,
           case when ts_raw is null or ts_raw = '' then received_at AT TIME ZONE 'UTC'
                when regexp_matches(ts_raw, '^\s*[+-]?\d+\s*$')
                     and try_cast(trim(ts_raw) as bigint) between -62135596800000 and 253402300799999
                then make_timestamp(try_cast(trim(ts_raw) as bigint) * 1000) end as ts_value
    from k
)
select frame_id, msg_pos, msg, kind, ts_raw, market, changes, levels,
       case when ts_value is null then ts_raw
            else strftime(ts_value, '%Y-%m-%dT%H:%M:%S')
                 || case when epoch_us(ts_value) % 1000000 <> 0
                         then '.' || lpad((epoch_us(ts_value) % 1000000)::varchar, 6, '0') else '' end
                 || '+00:00' end as event_ts,
       case when kind in ('last_trade_price', 'book') then 1
            when kind = 'price_change' and json_type(changes) = 'ARRAY' then json_array_length(changes)::bigint
            else 0 end as n_events
from t
