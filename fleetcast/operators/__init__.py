"""DataFrame transformations used to build the jobs.

Unless its docstring says otherwise, an operator expects readings as returned by
:func:`fleetcast.sources.tables.read_telemetry`: every row has a device ID and a timestamp,
and missing measurements are always represented as null.
"""
