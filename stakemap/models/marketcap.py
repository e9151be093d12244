"""Log-linear regression that estimates market cap from a company's other fundamentals."""

from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

CATEGORIES = ("sector", "industry", "country")
INPUTS = ("ebitda", "fulltimeemployees", "currentprice", "revenuegrowth", *CATEGORIES)

_STEPS = ("text", "index", "flags")
# Clipping log predictions to this magnitude keeps exp() positive and finite.
_LOG_LIMIT = 700


def _quantize(value: str) -> str:
    """Round to multiples of 1/256, so sums are exact and the fit is independent of partitioning."""
    return f"rint({value} * 256) / 256"


def _quantized_log(value: str) -> str:
    return _quantize(f"ln(IF({value} < double('inf'), {value}, NULL))")


def _with_features(rows: DataFrame) -> DataFrame:
    """Add the feature columns.

    Each combination of EBITDA sign and missing EBITDA or headcount has its own slopes and
    intercept.
    """
    log_exprs = {
        "_earnings": _quantized_log("abs(ebitda)"),
        "_staff": _quantized_log("fulltimeemployees"),
        "_price": _quantized_log("currentprice"),
    }
    cases = product(
        ("_earnings IS NULL", "ebitda > 0", "ebitda < 0"),
        ("_staff IS NULL", "_staff IS NOT NULL"),
    )
    numeric_exprs = [
        *[
            f"IF({earnings_condition} AND {staff_condition}, nvl({value}, 0), 0)"
            for earnings_condition, staff_condition in cases
            for value in ("1D", "_earnings", "_staff")
        ],
        "nvl(_price, 0)",
        "double(_price IS NULL)",
        _quantize("greatest(-1, least(1, nvl(revenuegrowth, 0)))"),
    ]
    category_exprs = {
        f"_{name}_text": f"nvl('is ' || {name}, 'missing')" for name in CATEGORIES
    }
    return rows.withColumns(
        {name: expr(sql) for name, sql in (log_exprs | category_exprs).items()}
    ).withColumn(
        "_numbers", array_to_vector(expr(f"array({', '.join(numeric_exprs)})"))
    )


def train(rows: DataFrame, label_col: str) -> PipelineModel | None:
    """Fit on positive market caps with one-hot encoded categories; return ``None`` if empty."""
    if rows.isEmpty():
        return None
    text_cols, index_cols, one_hot_cols = (
        [f"_{name}_{step}" for name in CATEGORIES] for step in _STEPS
    )
    stages = [
        StringIndexer(inputCols=text_cols, outputCols=index_cols, handleInvalid="keep"),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=["_numbers", *one_hot_cols], outputCol="_features"),
        LinearRegression(
            featuresCol="_features",
            labelCol="_log_cap",
            predictionCol="_predicted",
            regParam=1e-3,
        ),
    ]
    training_df = _with_features(rows).withColumn(
        "_log_cap", expr(_quantized_log(label_col))
    )
    return Pipeline(stages=stages).fit(training_df)


def predict(
    model: PipelineModel | None, rows: DataFrame, prediction_col: str
) -> DataFrame:
    """Add a positive, finite market cap estimate to each row, or null if there is no model."""
    if model is None:
        return rows.withColumn(prediction_col, lit(None).cast("double"))
    estimate = expr(f"exp(greatest(-{_LOG_LIMIT}, least({_LOG_LIMIT}, _predicted)))")
    return model.transform(_with_features(rows)).select(
        *rows.columns, estimate.alias(prediction_col)
    )


def quality(label_col: str, prediction_col: str) -> Column:
    """Return an aggregate expression for the RMSE between log predictions and log labels."""
    return expr(
        f"sqrt(avg(pow(ln({prediction_col}) - ln({label_col}), 2))) AS log_rmse"
    )
