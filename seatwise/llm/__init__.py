"""Operators that turn raw text into training data for language models.

===================  ====================================================================
``language``         identifies each text's language family, then its language
``exact_dedup``      finds exact duplicates by length, then prefix, then full hash
``near_dedup``       clusters near-duplicates by MinHash, verified on full shingle sets
``substring_dedup``  removes passages that already appear in an earlier document
``periodic_runs``    detects and collapses consecutive repetitions within a text
``fingerprints``     builds mergeable sketches for estimating text overlap
``pseudonyms``       replaces personal numbers and dates with keyed same-format values
``url_filter``       checks each capture against the blocklist as of its fetch time
``mixing``           upsamples and shuffles documents to reach target source proportions
``token_counts``     updates token totals incrementally from batches of changes
``packing``          packs token ids into fixed-length sequences
``chat``             renders a dialogue once per participant
``whitening``        projects embeddings onto their leading components at unit variance
===================  ====================================================================

``jobs`` applies these operators to the tables in a data directory. Null text is treated as empty unless stated
otherwise. A column added by an operator overwrites any input column of the same name; other columns are unchanged.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
