"""The fuel-price pipeline and its report jobs.

``fuel`` holds schemas and field maps; ``staging`` and ``marts`` build the
core tables; the ``*_jobs`` modules expose one function per job, each taking
``(spark, base)`` where ``base`` is the folder holding the raw tables.
"""
