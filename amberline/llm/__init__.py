"""Text corpus preprocessing for LLM training. The monitor does not depend on this package.

Documents are rows with `doc_id` and `text` columns. Unless documented otherwise, each operator:

- returns one row per input row, preserving duplicates, and no rows for empty input;
- preserves all input columns and adds its own, overwriting input columns with the same name;
- processes the full text, treating null as an empty string and invalid UTF-8 as U+FFFD.
"""
