"""Prepare text corpora for language-model training: filter, deduplicate, scrub and pack.

Operators take and return a DataFrame. Document-level operators add their results as columns and
pass all other columns through, overwriting any input column with the same name as a result.
"""
