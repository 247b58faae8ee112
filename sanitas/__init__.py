"""Hospital admission and municipal sanitation analytics on Spark.

Loads admissions, disease classifications, geography, social indicators and sanitation investment
into a validated dimensional warehouse on Parquet, in batches or as a stream, and answers questions
about treatment cost, length of stay, mortality and the savings better sewage coverage might bring.
Every job is a DataFrame, Spark SQL or Structured Streaming plan.
"""

__all__ = ["schema"]
