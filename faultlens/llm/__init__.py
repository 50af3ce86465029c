"""Jobs that prepare a text corpus for training language models.

Each module holds one operator that works on any DataFrame; ``queries`` applies them to
whole tables.  Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
