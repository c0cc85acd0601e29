"""Operators that turn a text corpus into training data for language models.

These conventions apply unless an operator documents otherwise:

- An operator reads only the columns that it names, so other columns cannot cause name collisions.
- Null text is treated as an empty string, and text is never truncated.
- Rows with a null id cannot be referenced and are ignored.
- Duplicate rows are processed once each, and empty input produces empty output.
- Work is partitioned by id, so duplicate texts do not cause skew as long as their ids differ.
"""
