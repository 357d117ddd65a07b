"""DataFrame -> DataFrame transformations.

Operators take and return DataFrames and never trigger a job, so a chain of
them compiles to one Catalyst plan.  Thresholds are keyword arguments.
"""
