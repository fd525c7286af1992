"""Binary classification by logistic regression on numeric features and one categorical feature."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

# Feature hashing needs no vocabulary, which suits free-text categories of unbounded cardinality.
_NUM_HASH_FEATURES = 1 << 14
# Just enough regularization to keep the coefficient finite for a category with only one class.
_L2_REG_PARAM = 1e-3
_MAX_MAGNITUDE = "1e100"
_FALLBACK_PREDICTION_SQL = "SELECT *, 0.5D AS chance FROM __THIS__"


def _finite_double_sql(col_name: str) -> str:
    """Return SQL for a column as a double, clamped so that its square is finite.

    NaN and infinite values become null.
    """
    as_double = f"CAST(`{col_name}` AS DOUBLE)"
    clamped = f"greatest(least({as_double}, {_MAX_MAGNITUDE}), -{_MAX_MAGNITUDE})"
    return f"CASE WHEN abs({as_double}) < CAST('inf' AS DOUBLE) THEN {clamped} END"


def train(
    df: DataFrame, label_col: str, numeric_cols: Sequence[str], category_col: str
) -> PipelineModel:
    """Fit a model on the labelled rows, imputing missing numeric values with the column mean.

    If there are no labelled rows, return a constant model that predicts 0.5.
    """
    labelled_df = df.select(
        col(label_col).cast("double"), *numeric_cols, category_col
    ).dropna(subset=label_col)
    labelled_df.persist()
    try:
        mean_exprs = [f"avg({_finite_double_sql(name)})" for name in numeric_cols]
        num_rows, *means = labelled_df.selectExpr("count(*)", *mean_exprs).first()
        if not num_rows:
            return PipelineModel([SQLTransformer(statement=_FALLBACK_PREDICTION_SQL)])
        centred_exprs = {
            f"centred_{index}": f"coalesce({_finite_double_sql(name)} - CAST('{mean or 0.0!r}' AS DOUBLE), 0)"
            for index, (name, mean) in enumerate(zip(numeric_cols, means))
        }
        select_list = ", ".join(
            f"{sql} AS {name}" for name, sql in centred_exprs.items()
        )
        imputer = SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
        hasher = FeatureHasher(
            numFeatures=_NUM_HASH_FEATURES,
            inputCols=[*centred_exprs, category_col],
            outputCol="features",
        )
        regression = LogisticRegression(
            labelCol=label_col, probabilityCol="chance", regParam=_L2_REG_PARAM
        )
        lr_model = regression.fit(hasher.transform(imputer.transform(labelled_df)))
        return PipelineModel([imputer, hasher, lr_model])
    finally:
        labelled_df.unpersist()


def score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted ``probability`` of the positive class."""
    scored_df = model.transform(df)
    is_constant = isinstance(scored_df.schema["chance"].dataType, DoubleType)
    probability = col("chance") if is_constant else vector_to_array(col("chance"))[1]
    return scored_df.select(*df.columns, probability.alias("probability"))
