"""Predict a column's data type from its name, training on mappings that declare a type.

The model is a decision list. Each feature (`clue`) of a name (each word, the last word, the full
name) predicts the type most often declared with it, and the highest-confidence prediction is used.
Majority voting absorbs label noise, and names with no known features get the most common type.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.scalars import empty_to_null, trim_white_space
from loadwright.operators.joins import balanced_join
from loadwright.sources.tables import read_table
from loadwright.storage.scratch import materialize
from loadwright.storage.warehouse import Warehouse

# Pseudo-count of errors added to each feature so rare features don't outrank well-supported ones.
CONFIDENCE_SMOOTHING = 2

NUM_FOLDS = 5

# Tokenize into runs of letters, also splitting at camel-case boundaries, e.g. 'NetVATAmount_2'.
_WORD_PATTERN = r"\p{Lu}+(?!\p{Ll})|\p{Lu}?[\p{L}&&[^\p{Lu}]]+"


def count_labels(mappings: DataFrame) -> DataFrame:
    """Count mappings by `source_column` and `declared_type`, as `uses`."""
    return mappings.groupBy("source_column", "declared_type").agg(
        F.expr("count(*) AS uses")
    )


def suggest_types(labels: DataFrame) -> DataFrame:
    """Return a `suggested_type` and a `confidence` below 1 for each column name in `labels`."""
    features = _extract_features(labels)
    rules = _fit_type_rules(_count_votes(features), ["clue"])
    return _predict_types(features.select("source_column", "clue"), rules, ["clue"])


def cross_validate(labels: DataFrame) -> DataFrame:
    """Count the labelled `mappings` and `correct` predictions for each declared type.

    Column names are hashed into folds, and each fold is scored by a model fit on the other folds.
    """
    features = _extract_features(labels).withColumn(
        "fold", F.expr(f"pmod(hash(source_column), {NUM_FOLDS})")
    )
    other_folds = F.expr(f"explode(array_remove(sequence(0, {NUM_FOLDS - 1}), fold))")
    rules = _fit_type_rules(
        _count_votes(features, "fold").withColumn("fold", other_folds), ["clue", "fold"]
    )
    predictions = _predict_types(
        features.select("source_column", "clue", "fold"), rules, ["clue", "fold"]
    )
    scored = labels.filter("declared_type IS NOT NULL").join(
        predictions, "source_column", "left"
    )
    return scored.groupBy("declared_type").agg(
        F.expr("sum(uses) AS mappings"),
        F.expr("sum(if(suggested_type = declared_type, uses, 0)) AS correct"),
    )


def suggest_mapping_types(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Suggest a type for each row of `mapping_rows`, and report the accuracy on held-out names."""
    mappings = _read_named_mappings(spark, data_dir)
    labels = materialize(count_labels(mappings))
    accuracy = cross_validate(labels).selectExpr(
        "sum(mappings) AS labelled_mappings",
        "sum(correct) / sum(mappings) AS held_out_accuracy",
    )
    Warehouse(spark, warehouse).report("type suggestions", accuracy.first().asDict())
    return balanced_join(
        mappings, materialize(suggest_types(labels)), ["source_column"], "left"
    )


def type_suggestion_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy on held-out column names for each declared type."""
    scores = cross_validate(
        materialize(count_labels(_read_named_mappings(spark, data_dir)))
    )
    return scores.withColumn("accuracy", F.expr("correct / mappings"))


def _read_named_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    declared_type = empty_to_null(F.lower(trim_white_space("data_type"))).alias(
        "declared_type"
    )
    mappings = read_table(spark, data_dir, "mapping_rows").filter("source_column != ''")
    return mappings.select("mapping_id", "source_column", declared_type)


def _extract_features(labels: DataFrame) -> DataFrame:
    words = F.transform(
        F.regexp_extract_all("source_column", F.lit(_WORD_PATTERN), 0), F.lower
    )
    features_sql = """
        array_union(
            transform(words, word -> 'word ' || word),
            array('any', 'name ' || source_column, 'last ' || nvl(try_element_at(words, -1), ''))
        )
    """
    return labels.withColumn("words", words).withColumn(
        "clue", F.explode(F.expr(features_sql))
    )


def _count_votes(features: DataFrame, *group_keys: str) -> DataFrame:
    labelled = features.filter("declared_type IS NOT NULL")
    return labelled.groupBy("clue", "declared_type", *group_keys).agg(
        F.expr("sum(uses) AS uses")
    )


def _fit_type_rules(votes: DataFrame, keys: list[str]) -> DataFrame:
    totals = votes.groupBy(*keys, "declared_type").agg(F.expr("sum(uses) AS uses"))
    rules = totals.groupBy(*keys).agg(
        F.expr("max(struct(uses, declared_type)).declared_type AS suggested_type"),
        F.expr(f"max(uses) / (sum(uses) + {CONFIDENCE_SMOOTHING}) AS confidence"),
    )
    return materialize(rules)


def _predict_types(features: DataFrame, rules: DataFrame, keys: list[str]) -> DataFrame:
    best_rule = F.expr("max(struct(confidence, suggested_type)) AS best")
    predictions = (
        balanced_join(features, rules, keys).groupBy("source_column").agg(best_rule)
    )
    return predictions.select("source_column", "best.suggested_type", "best.confidence")
