"""Jobs that keep tables up to date from streams of responses, readings and forecasts.

Each job is a class that runs on live streams. Its corresponding `stream_*` function backfills the
job from the landed tables, in arrival order, and returns the resulting table.
"""
