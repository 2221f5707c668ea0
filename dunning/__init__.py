"""Receivables and debt-collection analytics on Spark.

Raw paged-API feeds are landed as JSON, cleaned and de-duplicated into silver
tables, and rolled up into seven dashboard marts.  Subpackages:

- ``functions``: column functions (text cleaning, number reading, labels);
- ``operators``: DataFrame operators (cleaning, de-duplication, silver, rollups,
  marts, data-quality reports);
- ``sources``: the paged API, the JSON landing zone and the Parquet lake;
- ``plans``: the batch jobs and ready-to-run queries;
- ``streaming``: the incremental, streaming forms of the jobs.
"""
