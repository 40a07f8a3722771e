"""Batch jobs. Each reads from its input paths and writes named results under ``output``.

A rerun overwrites the job's previous results; anything else under ``output`` is left untouched.
"""
