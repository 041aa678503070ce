"""Classify free-text messages that have no keyword by the habit they report."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
)

from daytally.functions.texts import KEYWORDS
from daytally.operators.entries import read_messages, unrecognised
from daytally.session import cached, materialize

NO_HABIT = "none"
CLASSES = (*KEYWORDS, NO_HABIT)
# Messages with a label id divisible by this are held out of training to evaluate accuracy.
HOLDOUT_MODULUS = 5
FEATURE_BUCKETS = 2**16
SMOOTHING = 0.05


def classify_free_text(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `predicted` habit and holdout flag (`withheld`) for each unrecognised message.

    Naive Bayes over character trigrams of the full text tolerates typos and accents. It is
    trained on counts in a single pass, so results are deterministic.
    """
    label_counts = (
        labels.filter(col("label").isin(*CLASSES))
        .groupBy("raw_event_id")
        .agg(
            bool_or(col("label_id") % HOLDOUT_MODULUS == 0).alias("withheld"),
            *[count_if(col("label") == name).alias(name) for name in CLASSES],
        )
    )
    free_text = unrecognised(read_messages(raw)).select("raw_event_id", "text")
    messages = materialize(
        free_text.join(label_counts, "raw_event_id", "left"), "texts"
    )
    training = (
        messages.filter(~col("withheld"))
        .unpivot("text", list(CLASSES), "label", "votes")
        .filter(col("votes") > 0)
        .groupBy("text", "label")
        .agg(F.sum("votes").alias("count"))
    )
    is_holdout = coalesce("withheld", lit(False)).alias("withheld")
    return _predict(messages, training).select("raw_event_id", is_holdout, "predicted")


def _predict(messages: DataFrame, training: DataFrame) -> DataFrame:
    with cached(training):
        labels = sorted(training.agg(collect_set("label")).first()[0])
        if not labels:
            return messages.withColumn("predicted", lit(NO_HABIT))
        classes = lit(labels)
        indexed = training.withColumn(
            "label", array_position(classes, col("label")) - 1
        )
        model = NaiveBayes(smoothing=SMOOTHING, weightCol="count").fit(
            _with_features(indexed)
        )
    scored = model.transform(_with_features(messages))
    return scored.withColumn("predicted", get(classes, col("prediction").cast("int")))


def _with_features(df: DataFrame) -> DataFrame:
    """Add binary hashed character trigrams of `text`, normalising case, accents and digits."""
    normalised = translate(lower("text"), "áéíóúü123456789", "aeiouu000000000")
    padded = regexp_replace(
        concat(lit(" "), normalised, lit(" ")), r"[\s\p{Punct}]+", " "
    )
    trigrams = regexp_extract_all(padded, lit("(?s)(?=(...))"), 1)
    hashing_tf = HashingTF(
        inputCol="sequences",
        outputCol="features",
        numFeatures=FEATURE_BUCKETS,
        binary=True,
    )
    return hashing_tf.transform(df.withColumn("sequences", trigrams))
