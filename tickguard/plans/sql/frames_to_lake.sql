with ev as ({normalize_messages}),
timed as (
    select *,
           case when regexp_matches(event_ts,
                     '^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)$')
                then try_cast(left(event_ts, 10) as date) end as ts_date
    from ev
),
gated as (
    select case when event_id is null or length(event_id) < 6 then 'bad event_id'
                when event_type not in ('trade', 'quote', 'book') then 'bad event_type'
                when ts_date is null then 'unparseable event_ts'
                when market_id is null or length(trim(market_id, ' ')) = 0 then 'blank market_id'
                when asset_id is null or length(trim(asset_id, ' ')) = 0 then 'blank asset_id'
                when price is null or price < 0 or price > 1 then 'price outside [0,1]'
                when size < 0 then 'negative size' end as reason
    from timed
),
counts as (
    select 'valid' as zone, count(*) filter (where reason is null) as rows from gated
    union all
    select 'dlq', count(*) filter (where reason is not null) from gated
    union all
    select 'ingest_dlq', count(*) from ({_ingest_rejects})
)
select zone, rows::bigint as rows from counts
