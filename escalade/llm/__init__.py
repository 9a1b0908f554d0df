"""Operators that prepare text and vectors for training language models.

* ``language``        - language identification with calibrated confidence
* ``line_dedup``      - one copy of every line, near copies included
* ``simhash``         - groups of near-duplicate documents by SimHash distance
* ``decontamination`` - documents that contain benchmark items
* ``mixing``          - documents repeated or thinned to source shares
* ``passages``        - long passages that an earlier document already holds
* ``vectors``         - groups of near-duplicate embeddings
* ``token_counts``    - greedy word-piece lengths
* ``chat``            - conversations as training text with a loss mask
* ``scoring``         - log-probabilities under a backoff n-gram model

``words`` and ``tables`` hold what these share.
"""
