"""SparkSession configuration tuned for these jobs. Results do not depend on these settings."""

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Order lines compress to a few bytes each, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "256k",
}


def create_spark_session(builder: SparkSession.Builder) -> SparkSession:
    """Start a session, applying ``DEFAULT_SETTINGS`` for keys not set by ``builder`` or the deployment."""
    spark = builder.appName("tillbook").config(map=STARTUP_SETTINGS).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
