"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames: ``quality`` (adaptive quality
thresholds), ``toxicity`` (classifier chain), ``passages`` (repeated passages),
``chat`` (conversation logs to training text), ``mixing`` (source weights),
``packing`` (fixed-length sequences), ``pii`` (personal data), ``urls`` (address
filter), ``simhash`` (near-duplicate groups), ``sketches`` (document
fingerprints), ``trusted`` (quality classifier learned from good documents),
``phrases`` (collocations) and ``divergence`` (differences between sources).  ``queries`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
