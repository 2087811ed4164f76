"""Preparation of text corpora for language-model training.

Deduplication, decontamination, safety and quality filters, language-model
scores and sequence packing.  Every operator takes DataFrames and column names;
``corvid.llm.jobs`` applies them to a folder of Parquet tables.
"""
