"""qalens: Spark jobs for curating question/answer data and measuring chatbot answer quality.

Layers:

* ``functions``  - column expressions (match keys, trimming, batch labels, rates, similarity).
* ``sources``    - readers and writers (Parquet tables, CSV with byte-order mark, workbooks).
* ``operators``  - DataFrame -> DataFrame building blocks (dedup, checks, KPIs, profiles, ...).
* ``plans``      - end-to-end jobs that read a folder of tables and return result DataFrames.
* ``streaming``  - Structured Streaming jobs over arriving export files and the collector log.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys as _sys

try:
    # Ship this package's Python helpers (UDF bodies, grouped-map functions) with the tasks, so
    # executors need no installed copy of the package.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
