SELECT
    market_id,
    asset_id,
    date_trunc('minute', event_ts) AS minute,
    count(*) AS ticks,
    max(price) - min(price) AS price_range,
    sum(if(event_type = 'trade', size, 0)) AS volume,
    last(price ORDER BY event_ts, event_id DESC, price DESC) AS last_price
FROM lake_valid
GROUP BY ALL
