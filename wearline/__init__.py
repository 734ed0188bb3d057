"""Predictive maintenance for fleets of CNC machines, on Apache Spark.

A *unit* is one tool's run on one machine, a *cycle* is one cut, and a *reading* is the set of sensor
measurements for one unit and cycle. RUL is the remaining useful life in cycles.

``functions``  column expressions: machining physics, grading rules, numeric helpers
``operators``  DataFrame transformations
``models``     training, tuning, scoring and explaining tree models
``sources``    readers, writers and persisted tables
``plans``      batch jobs and reports over a directory of tables
``streaming``  streaming jobs that update tables incrementally
"""
