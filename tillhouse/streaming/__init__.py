"""Structured Streaming jobs that incrementally update the warehouse.

Each job takes streaming DataFrames, a warehouse and a checkpoint folder, and returns a
`DataStreamWriter`: choose a trigger and start it. No job uses a watermark, because late-arriving
order lines must be counted regardless of their delay.
"""
