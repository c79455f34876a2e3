"""Operators for preparing text corpora: counting, cleaning, matching and encoding documents.

Each module holds one operator, a function from DataFrame to DataFrame over a
table with the columns ``doc_id`` and ``text``.  ``queries`` applies them to the
tables of a folder.  Other columns of the input are ignored, whatever their names.
"""
