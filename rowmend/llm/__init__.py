"""Text preprocessing for language model training. Nothing else in rowmend depends on this package.

Document operators read the ``text`` column and, when comparing documents, the integer ``doc_id``
column. All other columns are preserved, unless overwritten by an output column of the same name.
Invalid UTF-8 bytes are read as U+FFFD.
"""

from pyspark import cloudpickle

import rowmend

# Pickle task code by value so executors need only the third-party libraries installed, not rowmend itself.
cloudpickle.register_pickle_by_value(rowmend)
