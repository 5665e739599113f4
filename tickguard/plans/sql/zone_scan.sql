select event_id, source, event_type, event_ts, market_id, asset_id, outcome, price, size, side, event_date
from lake_valid
