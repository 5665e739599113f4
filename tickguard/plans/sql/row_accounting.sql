with g as ({stream_reject_reasons}),
f as ({frames_to_lake})
select 'topic_split' as "check",
       ((select count(*) from event_topic)
        - (select count(*) filter (where reject_reason is null) + count(*) filter (where reject_reason is not null) from g))::bigint
           as difference
union all
select 'bar_ticks', ((select count(*) from lake_valid) - (select sum(ticks) from ({price_minutely})))::bigint
union all
select 'window_ticks', (2 * (select count(*) from lake_valid) - (select sum(tick_count) from ({sliding_window_stats})))::bigint
union all
select 'feed_split', ((select count(*) from ({normalize_messages}))
                      - (select sum(rows) from f where zone in ('valid', 'dlq')))::bigint
