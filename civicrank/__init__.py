"""civicrank: a Spark-native batch recommender for recreation programs.

The library turns a raw engagement log (resident, program, score, time) and a
program catalogue into validated training data, recency-weighted features, a
hybrid truncated-SVD / popularity model, ranked top-N slates, ranking metrics
and published batches with lineage.  Every stage is a function from
DataFrames to DataFrames, so Catalyst plans the work and Spark distributes it.

Sub-packages:

* ``sources``   - readers and writers for raw text files, tables and stores.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - quality checks, preparation, features, models, ranking,
  evaluation, lineage and monitoring.
* ``plans``     - whole jobs composed from the operators (one per report).
* ``streaming`` - incremental and streaming variants of validation and
  aggregation.
"""

from civicrank.config import Params

__all__ = ["Params"]
