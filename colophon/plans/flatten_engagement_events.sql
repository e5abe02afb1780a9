-- One flat row per analytics hit.
SELECT property_name, CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS event_day, make_timestamp(event_timestamp) AS event_time, event_name, user_pseudo_id,
       list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id, list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS engagement_time_msec, list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location, device.category AS device_category
FROM engagement_events
