"""Ad-click fraud analytics on Spark.

The package turns raw click logs into model features, rebalances the rare
download label, trains and compares classifiers, scores new clicks in batch or
from a live feed, and ranks the addresses worth blocking.  Every step is a
Spark DataFrame plan; nothing but scalars and fitted models reaches the
Spark driver.

Sub-packages:

* ``sources``   - reading tables, CSV files and uploaded files; sinks.
* ``functions`` - column expressions (calendar parts, bit narrowing).
* ``operators`` - DataFrame-to-DataFrame building blocks (counts, features,
  sampling, SMOTE, metrics, models, reports).
* ``plans``     - end-to-end jobs and the named queries over a table folder.
* ``streaming`` - Structured Streaming jobs over the live click feed.
"""

__version__ = "0.1.0"
