SELECT * FROM manifests WHERE contains(event_time, '2024-03-01')
