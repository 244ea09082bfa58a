"""Preparing text collections for language-model training.

Each module holds one operator over a table of documents.  Operators take
DataFrames and name the columns they read, return only the columns their
docstring lists, and never look at other columns, whatever those are called.
The functions that take ``(spark, tables_dir)`` apply an operator to the
``documents`` or ``pages`` table with production parameters.
"""

from tagtally.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)
