"""Prepare text corpora for training language models: filter, deduplicate, decontaminate, tokenize and store.

Operators take and return DataFrames. A *document* is a row with an integer ``doc_id`` and a ``text``. Nothing else
in the library depends on this subpackage. See ``README.md`` in this directory for usage.
"""
