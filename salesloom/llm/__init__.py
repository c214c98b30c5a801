"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
