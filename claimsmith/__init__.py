"""Workers' compensation medical-bill analytics on Apache Spark.

The package turns raw institutional, professional and pharmacy bill feeds into
the tables of the OMOP Common Data Model and runs cost, injury, prescribing,
provider and adherence analyses over them.  Every public function takes and
returns Spark DataFrames (or writes Parquet), so the work is planned by
Catalyst and executed across the cluster.
"""

__all__ = ["jobs"]
