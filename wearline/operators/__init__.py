"""DataFrame-to-DataFrame transformations.

Operators accept raw tables: unless documented otherwise, duplicate rows are counted once, and NaN and
infinite values are treated as null. No operator requires a unit, or any other group, to fit in a single task.
"""
