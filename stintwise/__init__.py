"""stintwise: lap-time analytics on Spark.

Cleaning, sequence features, as-of enrichment, train-fitted encoders,
time-aware validation, Spark ML regressors and a model-quality query pack,
all expressed as DataFrame plans that Catalyst optimises and Spark
distributes.
"""

__version__ = "0.1.0"
