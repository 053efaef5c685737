"""Statistical models fitted to trip data.

Spark first aggregates trips into counts and means per cell, route, zone or hour. Models are fitted
to those aggregates and applied as column expressions, so fitting never iterates over the trips.
"""
