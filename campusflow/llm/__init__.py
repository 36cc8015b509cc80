"""Operators that prepare a text corpus for training language models.

Each module holds one operator that takes and returns DataFrames:

    quality         hashed n-gram quality classifier
    exact           exact duplicates, frequent texts handled apart
    simhash         near duplicates by fingerprint distance
    decontaminate   removal of benchmark passages
    suffixes        byte passages that repeat, found by merging sorted suffixes
    repeats         word passages that repeat, found level by level
    bpe             encoding with reuse of chunks, and decoding
    token_files     compact files of token ids
    token_counts    tokens per section of a document
    licences        licence notices
    sharding        shards chosen by a weighted hash tree
    conversation_trie  shared openings of conversations
    whitening       embeddings without correlation

``jobs`` binds them to the stored tables. Nothing else in the library imports this package.
"""
