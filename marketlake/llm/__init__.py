"""Operators that turn a raw text corpus into training data for language models.

Unless an operator documents otherwise:

- It returns one row per input row, with the input columns plus its output columns. An input column
  with the same name as an output column is overwritten; other extra columns have no effect.
- Null text is treated as empty, and text of any length is processed without truncation.
- Ids are integers and may be null or duplicated. Where order matters, rows are sorted by id (nulls
  last), with ties broken by a hash of the text.
- Empty input produces an empty DataFrame with the usual output schema.
"""
