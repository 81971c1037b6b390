"""deskpulse: service-desk ticket SLA, classification and breach-risk analytics on Spark.

Every job is a chain of DataFrame transformations:

* ``sources``    read the ticket extract, holiday list, rule sheet and lookup tables
                 under declared schemas and clean them.
* ``functions``  column expressions: lenient date parsing, text normalisation,
                 severity bands, buckets.
* ``operators``  DataFrame -> DataFrame building blocks: deduplication, working
                 hours, rule classification, features, risk scoring, text
                 similarity, the boosted-tree model.
* ``plans``      the end-to-end jobs and report tables built from the operators.
* ``streaming``  incremental ingest of daily extract drops with checkpointed state.
"""

__version__ = "0.1.0"
