"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to the tables
of a corpus folder.

* ``warc``            - web pages to WARC archives and back, in bounded chunks.
* ``substrings``      - removal of long word sequences that occur more than once.
* ``quality``         - document rules from a table of thresholds.
* ``lines``           - removal of later copies of repeated line runs.
* ``pieces``          - SentencePiece-style encoding and decoding.
* ``simhash``         - near-duplicate documents by fingerprint distance.
* ``secrets``         - credentials in texts, with a ledger of scanned contents.
* ``urls``            - URL verdicts from rules and learned path templates.
* ``decontamination`` - passages of benchmark items in training documents.
* ``sharding``        - even shards from sampled split points.
* ``search``          - the best documents for each query, from an index of all texts.
* ``chat``            - conversations as training text, by compiled templates.
* ``spellings``       - spelling variants of frequent words.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with each job, which therefore need
# no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
