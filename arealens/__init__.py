"""arealens: grouped statistical analysis of area-level housing, commute and transit tables on Spark.

Every operator is a ``DataFrame -> DataFrame`` function that computes all groups (metros, periods,
strata) in one plan. Subpackages:

- ``sources``: readers and writers (landed feed, zip archives, CSV export, result bundles)
- ``functions``: column expressions (parsers, labels, distribution tails)
- ``operators``: generic grouped operators (profiling, missing values, distributions, segmentation,
  hypothesis tests, regression, clustering)
- ``plans``: the housing analyses composed from the operators, one function per job
- ``streaming``: incremental versions of the ingest jobs
"""

__version__ = "0.1.0"
