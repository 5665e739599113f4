select reject_reason, count(*)::bigint as n from lake_dlq group by reject_reason
order by n desc, reject_reason
