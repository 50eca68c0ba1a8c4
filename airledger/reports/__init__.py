"""Reports on the flights and their uploads.

Each report is a function whose parameters are named after its input tables, so it can run on a store snapshot or on
any other DataFrames. Its ``run_*`` function reads those tables from a directory. The ``.sql`` file of the same name
is an independent reference implementation used by the tests.
"""
