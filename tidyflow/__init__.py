"""tidyflow: cleaning, loading and analysing tabular records with Spark DataFrames.

Subpackages:

* ``functions`` - Column expressions: the amount grammar, CSV text splitting,
  repeatable uniform draws, time formatting.
* ``sources`` - readers for CSV files, CSV texts held in a table, and tables
  stored as Parquet in a folder.
* ``operators`` - DataFrame-to-DataFrame building blocks: record cleaning,
  key audits, column profiles, dense surrogate keys, typed conversion,
  synthetic trip generation and storage layouts.
* ``plans`` - end-to-end jobs that read a tables folder and return a
  DataFrame, such as the trip queries and the record cleaning job.
* ``streaming`` - Structured Streaming versions of the cleaning job, the
  running counts, the revenue report and the trip feed load.
"""

__version__ = "0.1.0"
