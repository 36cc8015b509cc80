"""End-to-end jobs composed from the operators.

Each job has a DataFrame-level function taking its inputs and parameters, and
a ``*_job(spark, root)`` binding that reads the stored tables below ``root``
and fills in default parameters from the data.
"""
