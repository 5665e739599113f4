with p as (
    select 'valid' as zone, event_date as partition_date, count(*)::bigint as rows from lake_valid group by event_date
    union all
    select 'dlq' as zone, rejected_date as partition_date, count(*)::bigint as rows from lake_dlq group by rejected_date
)
select zone, partition_date, rows, ((current_timestamp AT TIME ZONE 'UTC')::date - partition_date) > 5 as expired
from p where partition_date is not null
