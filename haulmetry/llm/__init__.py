"""Text corpus preparation for language-model training: filtering, deduplication, archiving, encoding and scoring.

Unless documented otherwise, all operators handle edge cases the same way:

- Null text is treated as an empty string, and texts are never truncated.
- A null id is preserved and sorts after every other id. Rows with equal ids are tied.
- Each input row produces one output row, so duplicates are preserved and empty input produces empty output.
- Extra columns never affect a result. Where they are passed through, a result column overwrites one of the same name.

The package is pickled by value, so executors need its third-party dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
