select date_trunc('hour', rejected_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' as hour, reject_reason, count(*)::bigint as n
from lake_dlq group by 1, 2
