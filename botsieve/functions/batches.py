"""Arrow batch size limit for passing large columns to Python workers."""

from pyspark.sql import DataFrame

BATCH_BYTES = 2 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_arrow_batch_limit(df: DataFrame) -> DataFrame:
    """Set a small Arrow batch size on the session if none is set, and return ``df`` unchanged.

    A task runs one worker per Python operator, and each holds several copies of its batch. At
    Spark's default of 64 MB, worker memory usage would grow with partition size.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONF, None) is None:
        conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    return df
