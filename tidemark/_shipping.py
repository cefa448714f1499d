"""Ship the package's own Python callbacks to executors by value.

UDF bodies defined in this package are pickled with their code, so Python
workers on executors do not need ``tidemark`` installed to run them.
"""

from pyspark import cloudpickle

import tidemark

cloudpickle.register_pickle_by_value(tidemark)
