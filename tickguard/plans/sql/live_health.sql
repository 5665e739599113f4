with c as (
    select (select count(*) from lake_valid)::bigint as valid_count,
           (select count(*) from lake_dlq)::bigint as dlq_count
)
select valid_count, dlq_count, 100.0 * dlq_count / nullif(valid_count + dlq_count, 0) as reject_pct from c
