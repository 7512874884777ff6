"""riskframe: clinical risk analytics as Spark DataFrame, MLlib and Structured Streaming jobs.

Modules:

- ``registry``: the six disease specs (features, ranges, labels) that drive every job.
- ``schemas``: explicit schemas of the record, cohort and request tables.
- ``sources``: table readers, cohort CSV files, older record layouts, the model store.
- ``functions``: Column expressions (banding, parsing, hashing, display text).
- ``operators``: DataFrame-to-DataFrame jobs over records, cohorts and scores.
- ``plans``: compositions that fit, evaluate, save and retrain models.
- ``streaming``: the same scoring and counting logic on a stream of requests.
"""

__version__ = "0.1.0"
