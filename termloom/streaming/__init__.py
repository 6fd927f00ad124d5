"""Structured Streaming jobs that update stored tables as changes or lines arrive.

The feed has unbounded lateness and may deliver duplicates, so the jobs use no watermarks and never
drop late data. Each job can be stopped at any point and restarted with the same output directory
without losing or duplicating rows.
"""
