"""Structured Streaming jobs.

Each job takes streaming DataFrames and returns a writer, so the caller sets the trigger and starts
the query. Checkpoints are stored next to the output, and jobs resume without losing or duplicating
rows. No job uses a watermark, so corrections are applied no matter how late they arrive.
"""
