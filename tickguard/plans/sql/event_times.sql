select frame_id, msg_pos, event_ts from ({_frame_messages}) where n_events > 0
