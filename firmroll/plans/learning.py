"""Machine learning on register text to fill gaps in the activity codes and term dictionaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.functions.text import normalize_text
from firmroll.operators import tagging
from firmroll.operators.activities import normalize_activities
from firmroll.operators.classifier import TokenClassifier, build_vocabularies
from firmroll.operators.clustering import cluster_by_words
from firmroll.operators.dictionary import DEFAULT_COUNTRY
from firmroll.operators.keyed import filter_required_fields
from firmroll.operators.profiles import filter_current_entries
from firmroll.operators.skew import ensure_min_parallelism
from firmroll.operators.synonyms import propose_synonyms
from firmroll.plans.common import Location, Stored, open_output_store
from firmroll.sources.dictionaries import load_dictionary
from firmroll.sources.scratch import materialize, eager_shuffle_cleanup
from firmroll.sources.store import TableStore
from firmroll.sources.tables import read_table, scan_registry


def _train_and_predict(
    vocabulary: DataFrame, rows: DataFrame, store: TableStore, model_name: str
) -> DataFrame:
    """Train on labelled rows that are not ``held_out``, save the model and score the other rows."""
    is_training_row = F.isnotnull("label") & ~F.col("held_out")
    with eager_shuffle_cleanup(rows.sparkSession):
        vocabulary = materialize(vocabulary)
        TokenClassifier.train(vocabulary, rows.filter(is_training_row)).save(
            store, model_name
        )
        return TokenClassifier.load(store, model_name).predict(
            vocabulary, rows.filter(~is_training_row)
        )


def sector_prediction(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict missing main activity codes from organization names and activities.

    Labelled organizations with an id divisible by 5 are held out and scored for model evaluation.
    """
    register = scan_registry(spark, folder)
    codes = register.activity_codes.selectExpr(
        "id AS main_activity_code_id", "id AS label"
    )
    with_labels = register.organizations.join(codes, "main_activity_code_id", "left")
    organizations = materialize(
        with_labels.selectExpr(
            "id", "label", "label IS NOT NULL AND id % 5 = 0 AS held_out"
        )
    )
    texts = register.name_entries.selectExpr(
        "organization_id", "name AS text"
    ).unionByName(
        register.activity_entries.selectExpr("organization_id", "description AS text")
    )
    normalized = ensure_min_parallelism(texts.dropna()).withColumn(
        "text", normalize_text("text")
    )
    vocabulary = build_vocabularies(normalized, "organization_id", "text")
    store = open_output_store(spark, output)
    return _train_and_predict(
        vocabulary, organizations, store, "sector_model"
    ).selectExpr(
        "id AS organization_id",
        "held_out",
        "prediction AS predicted_code_id",
        "confidence",
    )


def segment_prediction(
    spark: SparkSession,
    folder: str,
    country: str = DEFAULT_COUNTRY,
    output: str | None = None,
    target: Location = None,
) -> DataFrame:
    """Predict a segment for companies that the dictionary leaves untagged.

    Tagged companies with an ico ending in 0 or 5 are held out and scored for model evaluation.
    """
    texts = filter_required_fields(
        Stored(spark, folder, target).search_texts(), "search_text"
    )
    scored = tagging.count_rule_hits(texts, load_dictionary(spark, folder, country))
    companies = materialize(
        scored.select(
            F.col("ico").alias("id"),
            "search_text",
            F.get(tagging.select_labels("scores"), 0).alias("label"),
            F.right("ico", F.lit(1)).isin("0", "5").alias("held_out"),
        )
    )
    vocabulary = build_vocabularies(companies, "id", "search_text")
    store = open_output_store(spark, output)
    return _train_and_predict(vocabulary, companies, store, "segment_model").selectExpr(
        "id AS ico",
        "label AS dictionary_label",
        "prediction AS predicted_label",
        "confidence",
    )


def activity_clusters(
    spark: SparkSession, folder: str, clusters: int = 50
) -> DataFrame:
    """Cluster organizations by activity text and include the official code for evaluation."""
    organizations = read_table(spark, folder, "organizations").selectExpr(
        "id AS organization_id", "main_activity_code_id"
    )
    entries = filter_current_entries(read_table(spark, folder, "activity_entries"))
    activities = normalize_activities(ensure_min_parallelism(entries))
    assignments = cluster_by_words(activities, "organization_id", "activity", clusters)
    return organizations.join(assignments, "organization_id")


def term_synonyms(
    spark: SparkSession, folder: str, country: str = DEFAULT_COUNTRY, count: int = 5
) -> DataFrame:
    """Suggest inflections and synonyms for each dictionary term from all activity descriptions."""
    descriptions = (
        read_table(spark, folder, "activity_entries").select("description").distinct()
    )
    activities = normalize_activities(descriptions)
    return propose_synonyms(
        activities, "activity", load_dictionary(spark, folder, country), count
    )
