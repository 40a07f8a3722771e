"""Text corpus preparation for language model training.

``extraction``       main-text extraction from web pages
``language``         language identification for words and documents
``quality``          model-based quality scoring
``toxicity``         model-based toxicity scoring, robust to obfuscated spellings
``line_dedup``       line deduplication across documents
``substring_dedup``  deduplication of long repeated passages
``jaccard_join``     exact and near-duplicate document detection
``decontamination``  detection of documents that leak benchmark items
``segmentation``     n-best SentencePiece encoding, and decoding
``neighbours``       nearest-neighbour search over embeddings
``queries``          queries that run each of the above on a directory of tables

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code into tasks, so executors need NumPy, pandas and Arrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
