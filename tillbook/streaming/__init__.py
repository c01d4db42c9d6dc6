"""Structured Streaming jobs. Each processes the available files, commits and stops.

Calling a job again with the same ``store_dir`` resumes it. Lines are entered manually and can
arrive arbitrarily late, so no job uses a watermark that would drop them.
"""
