"""Operators that prepare text collections for training language models.

Every operator takes and returns DataFrames.  Work on whole texts that built-in
expressions cannot express runs in Arrow batches inside the tasks
(``mapInArrow``), a bounded number of bytes at a time; Spark partitions and
shuffles the rest.  ``weft.llm.queries`` applies each operator to a folder of
tables.
"""
