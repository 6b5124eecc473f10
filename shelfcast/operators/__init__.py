"""DataFrame-to-DataFrame transformations with no file I/O.

A time series is a DataFrame with a date column `ds`, a target column `demand` and any number of
`keys` that identify the series. Once aggregated to one row per day, a series is bounded by its date
range, regardless of its raw row count. This bound lets window functions and models process one
series at a time.
"""
