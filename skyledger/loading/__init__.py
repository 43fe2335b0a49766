"""Jobs that load data into warehouse tables.

Plain appends write duplicate rows when rerun. All other jobs are idempotent: rerunning them, or
restarting them after an interruption, gives the same result as a single successful run.
"""
