"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface and a thin report
function ``(spark, data_dir)`` that applies it to a whole table.  Nothing
else in the library imports this subpackage.
"""
