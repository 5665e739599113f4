select event_id, source, event_type, event_ts, market_id, asset_id, outcome,
       price::double as price, size::double as size, side
from lake_valid
