"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface;
``queries.py`` applies them to the tables of a folder. Large intermediate
results are written to the shared folder the session names in
``spark.checkpoint.dir``, so a lost executor never takes them along.
"""
