with g as ({stream_reject_reasons}),
s as ({strict_validate})
select g.record_id, g.reject_reason as stream_reason, case when not s.valid then s.reason end as strict_reason
from g join s on s.record_id = g.record_id
where (g.reject_reason is not null) <> (not s.valid)
