"""Preparation of text, page and embedding corpora for training language models.

Each operator module takes DataFrames and column names and reads only the
columns it is given; any other column is ignored, so clashing names do no harm.
:mod:`placeweave.llm.jobs` applies the operators to a folder of tables.
"""
