"""Operators that prepare a text corpus for training language models.

All operators take DataFrames with an integer ``doc_id`` column and a ``text`` column, and follow these rules:

- A document is identified by its id and text. Duplicate rows count as one document, and each duplicate
  gets that document's result. A null id is treated like any other id.
- Null text is treated as an empty string. Text is never truncated on read, regardless of length.
- Empty input produces an empty result with the usual output schema.
- Other columns never affect the result. Operators that add columns overwrite those with the same name, and operators
  that filter or rewrite documents return exactly the input columns.
"""

from headrace.session import register_pickle_by_value_once

register_pickle_by_value_once(__name__)
