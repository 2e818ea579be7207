"""bazaar: a Spark-native warehouse for a multi-seller marketplace.

Raw broker messages and catalog snapshots land in a bronze layer, are validated,
deduplicated and historised (type-2 slowly changing dimensions) into silver, and
are published as a star schema in gold. On top of gold sit the seller sales
reports, per-seller row filtering, auditable erasure of personal data and
threshold alerts over the database's operational logs.

Every job is a DataFrame-to-DataFrame function so that batch and streaming
share one code path and Catalyst plans the whole job.
"""

__version__ = "0.1.0"
