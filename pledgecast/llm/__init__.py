"""Text corpus preparation for language-model training: filtering, deduplication and tokenisation.

Document operators read the columns ``doc_id`` and ``text`` and ignore all others, whatever
their names. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
