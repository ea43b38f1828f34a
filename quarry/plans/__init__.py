"""Batch jobs.  Each job has a DataFrame-level core and a ``(spark, root)`` runner
that loads its tables from the folder ``root``; reference SQL for checking a
job against another engine sits beside it as a ``*_SQL`` constant."""
