"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job processes the files added since its last run and then exits, so it can be scheduled as
often as freshness requires. Checkpoints are stored in the lake. Meters report weeks late and a few
clocks are off by years, so no job uses a watermark and late data is never dropped.
"""
