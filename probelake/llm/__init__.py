"""Operators that prepare text for training language models.

Each module holds one operator with a general interface; :mod:`probelake.llm.jobs`
binds them to a folder of source tables. The rest of the library does not import
this package.
"""
