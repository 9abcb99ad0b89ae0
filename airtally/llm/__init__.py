"""Operators that prepare training data for language models.

All operators follow the same conventions. Null text is treated as an empty string. Added columns
replace input columns of the same name, and all other columns pass through regardless of their
names. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
