"""Prepare text corpora for language-model training: archives, filters, mixing and token files.

No other part of gridtide imports this subpackage. Its operators take *documents*, a DataFrame with
a long `doc_id` and a string `text`. Both columns may contain duplicates and nulls. Other columns
are ignored or passed through, regardless of their names.
"""
