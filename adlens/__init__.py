"""adlens: mobile ad-exchange log analytics on Apache Spark.

Every job is a function from DataFrames (or table paths) to DataFrames, built
from the DataFrame and Spark SQL APIs so that Catalyst plans it and the same
code runs on a laptop or a cluster.

Modules:
  sources    readers for the raw log text, the typed log and the lookup tables
  functions  column expressions (blank tests, lenient numbers, geohash, ids)
  operators  measures, reports, taggers, profiles, geo, geocoder JSON, graphs
  sinks      text report layouts, JSON / JDBC writers, the profile store upsert
  plans      end-to-end jobs that chain operators and write their outputs
  streaming  Structured Streaming versions of the running reports and stores
"""

__version__ = "0.1.0"
