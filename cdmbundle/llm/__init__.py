"""Operators that prepare large text, page and vector collections for model training.

Each module is one operator with a general interface over DataFrames;
``jobs`` applies them to a folder of Parquet tables. Nothing else in the
library depends on this subpackage.
"""
