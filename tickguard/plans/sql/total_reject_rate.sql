with c as (
    select (select count(*) from ({_ingest_rejects}))::bigint as ingest_rejects,
           (select count(*) from lake_dlq)::bigint as stream_rejects,
           (select count(*) from lake_valid)::bigint as valid_count
)
select ingest_rejects, stream_rejects, valid_count,
       coalesce(round((ingest_rejects + stream_rejects)::double
                      / nullif(ingest_rejects + stream_rejects + valid_count, 0) * 10000) / 10000 + 0.0, 0.0)
           as reject_rate
from c
