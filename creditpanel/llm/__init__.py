"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries``
applies them to the standard tables.  Nothing else in the library imports this
subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so a cluster needs no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
