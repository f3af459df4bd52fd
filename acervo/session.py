"""Session helpers: where jobs put what they write."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Removes a query's shuffle files at its end instead of when the driver collects its garbage.
RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The folder that the driver and all executors share.

    It is the cluster's ``spark.checkpoint.dir``; a session without that setting
    uses a folder in its warehouse, which every session has.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    return (configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_acervo").rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/acervo-{purpose}-{uuid.uuid4().hex}"


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that tells names apart which differ in case only.

    Its DataFrames can be written, and their columns named, although ``spark`` takes such
    names for the same. The settings of ``spark`` stay as they are.
    """
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set("spark.sql.caseSensitive", True)
    return own


def cut_lineage(df: DataFrame, release: bool = False) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    Used where one result feeds several actions or passes: later reads start
    from the written table, so a lost executor recomputes from there rather
    than from the sources. Unlike ``DataFrame.checkpoint`` the result is columnar
    and compressed, so later passes read only the columns they need. The table
    is deleted when the session's JVM ends.

    ``release`` frees the shuffle files of ``df`` once it is written. The session has the setting
    for it only meanwhile, so other threads should not write at the same time.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "stage")
    if release:
        own = spark.conf.get(RELEASE, "false")
        spark.conf.set(RELEASE, "true")
        try:
            df.write.parquet(path)
        finally:
            spark.conf.set(RELEASE, own)
    else:
        df.write.parquet(path)
    written = spark._jvm.org.apache.hadoop.fs.Path(path)
    written.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).deleteOnExit(written)
    return spark.read.schema(df.schema).parquet(path)  # known schema: no footer scan
