"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. All columns are nullable, and duplicate
rows are allowed. Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Words are
delimited by ASCII whitespace, and lines by line feeds. Other columns never affect the result. When
an operator adds a column, it overwrites any input column of the same name.

The rest of the library doesn't depend on this package.
"""
