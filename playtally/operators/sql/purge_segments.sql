SELECT * FROM segments WHERE contains(event_time, '2024-02-28') IS NOT TRUE
