"""Operations that prepare a text corpus for language-model training.

Each module holds one operator over a table of documents; ``queries`` applies them to
the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the operators' code with them, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
