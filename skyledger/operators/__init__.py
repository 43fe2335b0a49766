"""DataFrame-to-DataFrame transformations. None of them modifies a stored table.

Two kinds of input recur. Observations are stored rows and may contain any number of duplicates of a
city-hour. Hourly observations are deduplicated by city-hour, as returned by ``versions.newest_versions``
or a keyed table, so a city has at most 8,784 of them per year however often it was loaded. Operators
may therefore use an ordered per-city window on deduplicated input, but never on stored observations.
"""
