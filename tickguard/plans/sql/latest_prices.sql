with ranked as (
    select market_id, asset_id, event_ts, price,
           row_number() over (partition by market_id, asset_id order by event_ts desc, event_id, price) as rn
    from lake_valid
)
select market_id, asset_id, event_ts as last_ts, price from ranked where rn = 1
