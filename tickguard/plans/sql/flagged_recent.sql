select asset_id, market_id, window_start, price_range, volume from lake_flagged
order by window_start desc, asset_id, market_id, price_range desc, volume desc nulls last
limit 200
