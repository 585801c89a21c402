"""Video-on-demand playback analytics on Spark: computes watch time from request logs."""
