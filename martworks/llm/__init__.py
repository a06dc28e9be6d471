"""Operators that prepare a text corpus for training language models.

Spark partitions, shuffles and joins the documents; within each task, NumPy processes text in batches of about
1 MB. Unless documented otherwise, all operators follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Documents are processed whole, so each must fit in a task's memory, at a few dozen bytes per character.
- Each input row produces one output row, so duplicates are preserved and empty input yields empty output.
- Other columns pass through unchanged, except that an output column overwrites an input column of the same name.
"""
