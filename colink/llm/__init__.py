"""Prepare web text for language model training: extract, filter, scrub, tokenize and pack.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` and
follows these rules:

- Null text is treated as an empty string, and text is never truncated.
- Rows are processed independently, so duplicate rows produce duplicate results, and a null
  ``doc_id`` is passed through.
- Other columns are never read, regardless of name. Operators that return documents preserve them.
- Empty input produces empty output.

Nothing else in the library imports this package.
"""
