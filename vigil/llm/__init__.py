"""Preparation of text corpora for language-model training, as Spark jobs.

Near-duplicate detection, classification, detection of personal data and
secrets, tokenization, token files, packing and exact vector search. Each
module holds one operator; ``queries`` applies them to a folder of tables.
"""
