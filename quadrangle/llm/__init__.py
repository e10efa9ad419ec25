"""Operators that prepare a text corpus for training language models.

Each operator's docstring describes its edge cases. These rules apply to all operators:

- Null text is treated as empty, and every text is processed in full regardless of length.
- Operators that evaluate texts independently return one row per input row, regardless of its id.
- Operators that compare documents require an id. They drop rows with a null id and deduplicate by
  id, keeping the row whose content sorts first.
- An output column overwrites an input column of the same name. Unrelated input columns are not read.
- Empty input produces an empty result with the usual schema.
"""
