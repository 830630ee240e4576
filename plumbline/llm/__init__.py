"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Its code and vocabularies are serialized with each task, so
executors need neither the package nor the tokenizer files.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
