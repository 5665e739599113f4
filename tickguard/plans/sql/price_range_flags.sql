with s as ({sliding_window_stats})
select *, 'price_range' as rule, (window_start AT TIME ZONE 'UTC')::date as window_date from s where price_range >= 0.15
