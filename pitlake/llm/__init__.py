"""Text corpus preparation for language-model training: extraction, cleaning, scoring and packing.

The operators take a DataFrame with ``doc_id`` and ``text`` and ignore all other columns, regardless
of name. Null text is treated as empty. ``queries`` applies each operator to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
