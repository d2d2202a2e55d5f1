"""Streaming jobs that incrementally update tables from the daily feed.

Each job takes a stream of ``(line_id, arrived_at, line)`` and a folder for its table and checkpoint.
No job uses a watermark, because reports arrive up to a year late and no line may be dropped. Final
results are independent of batch boundaries, arrival order and restarts.
"""
