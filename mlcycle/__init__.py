"""mlcycle: the data side of a machine-learning lifecycle on Spark.

Ingest event files, build batch and streaming features, assemble point-in-time
correct training sets, train and tune classifiers, score tables and streams
(with canary and blue/green splits), measure drift and model quality by slice,
and decide when to retrain.  Every operator is a function from Spark DataFrames
to a Spark DataFrame, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
