"""Preparation of language-model training data.

One module per operator, each taking and returning Spark DataFrames:

- ``licences``: covered spans of licence texts and notices
- ``quality``: rule counts and a likelihood-ratio filter against trusted text
- ``language_model``: class-based bigram model, trained and scored on a corpus
- ``repeats``: byte-exact removal of passages that earlier documents hold
- ``neighbours``: approximate nearest neighbours through a k-means tree
- ``credentials``: secrets, and weaker findings that complement each other
- ``url_filter``: host rules backed by boosted trees on lexical features
- ``near_duplicates``: documents whose word n-grams overlap
- ``packing``: token sequences of power-of-two length, one document each
- ``byte_pairs``: byte-level BPE encoding and decoding

``jobs`` applies them to the tables of a corpus folder.
"""
