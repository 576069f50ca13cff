"""Preparation of text and vectors for training language models.

Each module holds one operator as DataFrame -> DataFrame functions, followed by the job
that applies it to a folder of tables (``documents``, ``labels``, ``benchmark``,
``embeddings``).  Nothing else in the library imports this package.
"""
