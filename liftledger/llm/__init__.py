"""Operators for preparing text corpora for language-model training.

Deduplication, quality rules, personal data, language identification, source
mixing, chat formatting and tokenizing. Every operator takes and returns
DataFrames; :mod:`liftledger.llm.jobs` applies them to whole tables.
"""
