"""quarry: analytics on Spark, from raw files to evaluated models.

Subpackages:

- ``sources``: staged CSV / JSON scans, file manifests, CSV sinks and table replacement.
- ``functions``: column-level helpers (text cleaning, percentages, hashing, tokens, p-values).
- ``operators``: schema-generic ``DataFrame -> DataFrame`` operators (cleaning, ranking,
  profiling, statistical tests, encoders, text models, page extraction, metrics).
- ``plans``: the end-to-end jobs of each workload, composed from the operators.
- ``streaming``: incremental versions of the trending build and review statistics.
"""

__version__ = "0.1.0"
