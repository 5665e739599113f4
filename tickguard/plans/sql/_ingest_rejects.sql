select frame_id from ws_frames where try_cast(raw as json) is null
union all
select frame_id from ({_frame_messages}) where n_events = 0
