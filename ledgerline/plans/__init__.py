"""Jobs and reports built from the sources, operators and sinks.

Each module exposes pure transforms (DataFrame in, DataFrame out) and `run_*`
functions that read the raw tables from a folder and return a result frame.
"""
