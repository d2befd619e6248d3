SELECT * EXCLUDE added_batch FROM dim_calendar_extended WHERE added_batch = 0
