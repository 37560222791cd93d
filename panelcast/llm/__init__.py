"""Operators that prepare web text for training language models.

Each module holds one operator with a general interface of its own and the job
of ``(spark, data_dir)`` that applies it to a whole table.
"""
