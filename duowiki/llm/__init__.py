"""Preparation of text corpora for training language models.

Each module holds one operator as DataFrame-to-DataFrame functions;
``queries`` applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need the
# third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
