-- Every web event once.
SELECT DISTINCT user_pseudo_id, event_timestamp, event_name, page_location FROM unpacked_web_events
