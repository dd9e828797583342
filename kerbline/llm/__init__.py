"""Prepare text corpora for training language models: extract, filter, deduplicate, mix and pack.

Nothing else in the library depends on this package. Its operators follow these conventions:

* Inputs follow the schemas in :mod:`kerbline.llm.tables`, and only the required columns are read.
  Extra columns, regardless of name, are ignored, or passed through by operators that return full rows.
* Null text is treated as an empty string. Texts are processed in full, regardless of length.
* Rows with the same id are assumed to be duplicates.
* Intermediate results are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""
