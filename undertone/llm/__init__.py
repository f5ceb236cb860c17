"""Operators that turn a raw corpus into training data for language models.

| Module | Operator |
| --- | --- |
| ``language`` | Language identification by cross-parsing against suffix automata |
| ``toxicity`` | Toxic passage detection using maximum-scoring segments of token log-odds |
| ``url_filter`` | Block and allow rules, propagated through redirects and canonical links |
| ``line_dedup`` | Exact and near-duplicate line removal using a deletion-neighbourhood join |
| ``simhash`` | Near-duplicate document detection using SimHash and Golay-code keys |
| ``embedding_dedup`` | Near-duplicate vector detection using product quantisation |
| ``fingerprints`` | Mergeable bottom-k sketches of word shingles |
| ``bpe`` | Speculative byte-pair encoding with verification, and decoding |
| ``packing`` | Best-fit-decreasing packing of token ids into training sequences |
| ``warc``, ``fixity`` | WARC files and Merkle audits of their replicas |

Shared conventions: operators that return the input rows preserve the other input columns, and output columns
overwrite input columns of the same name. Empty input produces an empty result with the usual schema.
"""
