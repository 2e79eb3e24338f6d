"""tallyforge: per-entity count features, keyed feature tables, boosted-tree
training, run tracking and batch scoring, written as Spark jobs.

The library is organised as:

* ``sources``   - reading raw tables (Parquet, CSV) and the versioned table store.
* ``operators`` - relational jobs: count features, data-quality reports,
                  splits, feature tables, claim reduction, boosting, search,
                  run and model registry.
* ``functions`` - column-expression builders: regression metrics, tree scoring.
* ``plans``     - end-to-end jobs composed from the operators.
* ``streaming`` - Structured Streaming jobs over the activity feeds.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
