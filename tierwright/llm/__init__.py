"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Reporting operators read only these
two columns. Operators that filter or rewrite documents preserve all input columns, regardless of their names.
"""
