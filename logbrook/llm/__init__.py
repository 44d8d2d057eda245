"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames of documents (an id and a
text column) or of conversations: deduplication on exact texts, fingerprints,
bytes and word windows, quality scoring, secret tagging, token counting,
benchmark decontamination, source mixing and chat formatting.
``logbrook.llm.queries`` applies them to the tables of a data folder.

All operators share these rules: a null text counts as empty, an empty input
gives an empty result with the same columns, and only the named id and text
columns are read, so further columns cannot clash.
"""
