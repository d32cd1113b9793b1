"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator reads the `doc_id` and `text` columns and returns one row per input row.
Null text is treated as empty, null or duplicate ids pass through unchanged, texts are never truncated, other columns
are ignored regardless of their names, and empty input produces empty output.
"""

from feedmart.session import pickle_module_by_value

pickle_module_by_value(__name__)
