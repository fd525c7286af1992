"""Use secret bytes as a column without exposing them in query plans, logs or error messages."""

import pyarrow as pa
from pyspark.sql import Column, SparkSession

# Ciphers run inside higher-order functions, where Spark rejects subqueries by default because
# they might be correlated.
_SUBQUERIES_IN_LAMBDAS_CONF = (
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions"
)


def enable_secret_columns(spark: SparkSession) -> None:
    """Allow secret columns in higher-order functions, for this session and streams it starts."""
    spark.conf.set(_SUBQUERIES_IN_LAMBDAS_CONF, "true")


def secret_column(value: bytes) -> Column:
    """Wrap the value in a scalar subquery, since plans print literals but not local table rows."""
    return SparkSession.active().createDataFrame(pa.table({"secret": [value]})).scalar()
