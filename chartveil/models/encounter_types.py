"""Impute encounter types from encounter activity."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.functions.dates import parse_timestamp, days_between
from chartveil.functions.values import is_true
from chartveil.models.training import training_rows, with_features
from chartveil.operators.joins import union_all
from chartveil.plans.lookups import with_encounter_type
from chartveil.sources.extract import Extract, Source, open_extract
from chartveil.sources.locations import ScratchSpace

# Maps each encounter activity table to its event date column, if it has one.
ACTIVITY_DATE_COLUMNS = {
    "pat_enc_dx": None,
    "tdl_tran": "orig_service_date",
    "order_med": "ordering_date",
    "order_proc": "ordering_date",
}

TREE_DEPTH = 8
MIN_INSTANCES_PER_LEAF = 25


def encounter_type_imputation(
    spark: SparkSession, source: Source, train_before: str = "2023-01-01"
) -> DataFrame:
    """Train a decision tree to impute the type of encounters that have no mapped type.

    The tree is trained on labeled encounters dated before ``train_before``. All other encounters
    are scored, so those with a ``known_type`` serve as a holdout set. ``confidence`` is the
    probability of the predicted class.
    """
    extract = open_extract(spark, source)
    encounters = ScratchSpace(spark).keep(
        _build_encounter_features(extract, train_before)
    )
    train_df = encounters.filter("is_training")
    scoring_df = encounters.filter(~F.col("is_training"))
    class_counts = dict(train_df.groupBy("known_type").count().collect())
    classes = sorted(class_counts)

    if len(classes) < 2:
        predicted, confidence = (
            (F.lit(classes[0]), F.lit(1)) if classes else (F.lit(None), F.lit(None))
        )
    else:
        n_rows = sum(class_counts.values())
        label_index = F.array_position(F.lit(classes), F.col("known_type")) - 1
        labeled_df = train_df.withColumn("label", label_index)
        tree = DecisionTreeClassifier(
            maxDepth=TREE_DEPTH,
            minInstancesPerNode=min(MIN_INSTANCES_PER_LEAF, n_rows // 50 + 1),
            seed=0,
        )
        with training_rows(labeled_df, "pat_enc_csn_id", n_rows) as cached_df:
            scoring_df = tree.fit(cached_df).transform(scoring_df)
        predicted = F.lit(classes)[F.col("prediction").cast("int")]
        confidence = F.array_max(vector_to_array(F.col("probability")))
    return scoring_df.select(
        "pat_enc_csn_id",
        "known_type",
        predicted.cast("string").alias("predicted_type"),
        confidence.cast("double").alias("confidence"),
    )


def _build_encounter_features(extract: Extract, train_before: str) -> DataFrame:
    activities = union_all(
        extract.table(name, having=["pat_enc_csn_id"]).select(
            "pat_enc_csn_id",
            F.lit(table_index).alias("table_no"),
            (F.col(date_col) if date_col else F.lit(None)).alias("done_at"),
        )
        for table_index, (name, date_col) in enumerate(ACTIVITY_DATE_COLUMNS.items())
    )
    activity_stats = activities.groupBy("pat_enc_csn_id").agg(
        F.max("done_at").alias("last_done_at"),
        *(
            F.count_if(F.col("table_no") == i).alias(name)
            for i, name in enumerate(ACTIVITY_DATE_COLUMNS)
        ),
    )
    encounters = extract.table("pat_enc").join(activity_stats, "pat_enc_csn_id", "left")
    is_before_cutoff = F.col("contact_date") < parse_timestamp(train_before)
    return with_features(
        with_encounter_type(encounters, extract), _feature_columns()
    ).select(
        "pat_enc_csn_id",
        F.col("enc_type").alias("known_type"),
        is_true(F.isnotnull("enc_type") & is_before_cutoff).alias("is_training"),
        "features",
    )


def _feature_columns() -> dict[str, Column]:
    presence_cols = (
        "visit_provider_id",
        "checkin_time",
        "height",
        "weight",
        "bp_systolic",
    )
    return {
        **{f"has_{name}": F.isnotnull(name) for name in presence_cols},
        **{f"n_{name}": F.col(name) for name in ACTIVITY_DATE_COLUMNS},
        "checkin_hours_from_noon": F.abs(F.hour("checkin_time") - 12),
        "days_of_activity": days_between("contact_date", "last_done_at"),
    }
