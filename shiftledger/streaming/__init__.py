"""Streaming jobs that share their logic with the equivalent batch jobs.

Each call processes the data that has arrived since the last call with the same output directory.
The business accepts back-dated rows without limit, so there are no watermarks and late data is
never dropped.
"""
