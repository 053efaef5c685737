"""Data sources and storage: landing files, raw directories and catalog tables."""
