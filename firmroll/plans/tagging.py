"""Plans that tag companies, clients and documents, and report the underlying matches and scores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll import schemas
from firmroll.concurrency import run_concurrently
from firmroll.functions.lists import clean_strings, slugify_labels
from firmroll.functions.text import normalize_text, normalized_to_slug
from firmroll.operators import tagging
from firmroll.operators.clients import tag_clients
from firmroll.operators.dictionary import DEFAULT_COUNTRY, Dictionary
from firmroll.operators.keyed import union_all
from firmroll.operators.loading import stored_companies
from firmroll.operators.rules import prepare_rules, scan_rules
from firmroll.operators.skew import ensure_min_parallelism
from firmroll.plans.common import (
    Location,
    Stored,
    open_output_store,
    tag_current_companies,
)
from firmroll.publishing.target import SLOT_TABLES
from firmroll.sources.dictionaries import (
    resolve_dictionary_file,
    load_dictionary,
    read_dictionaries,
    extract_terms,
)
from firmroll.sources.store import Version
from firmroll.sources.tables import read_table


def company_keywords(
    spark: SparkSession, folder: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return one profile per current company, with its business segments in rank order."""
    companies_df = tag_current_companies(spark, folder, country)
    return companies_df.select(
        "ico", "organization_id", *schemas.TEXT_ATTRIBUTES, "keywords"
    )


def dictionary_rules(
    spark: SparkSession,
    folder: str,
    country: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Return the valid rules of every dictionary in a folder, prepared for tagging.

    If ``country`` or ``path`` is given, read only that dictionary and raise an error if it is
    not valid for a refresh.
    """
    if country is None and path is None:
        return prepare_rules(scan_rules(read_dictionaries(spark, folder)))
    dictionary_args = (folder, country or DEFAULT_COUNTRY, path)
    load_dictionary(spark, *dictionary_args)
    return prepare_rules(scan_rules(resolve_dictionary_file(spark, *dictionary_args)))


def folded_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalized form and label slug of each registered name."""
    names_df = read_table(spark, folder, "name_entries")
    normalized_df = names_df.select("entry_id", normalize_text("name").alias("folded"))
    return normalized_df.withColumn("slug", normalized_to_slug("folded"))


def search_texts(
    spark: SparkSession, folder: str, target: Location = None
) -> DataFrame:
    """Return the search text used for term matching for each stored company."""
    return Stored(spark, folder, target).search_texts()


def term_matches(
    spark: SparkSession,
    folder: str,
    country: str = DEFAULT_COUNTRY,
    target: Location = None,
) -> DataFrame:
    """Return the matched terms per stored company and rule, with each term's first position."""
    dictionary = load_dictionary(spark, folder, country)
    matches_df = tagging.match_terms(
        Stored(spark, folder, target).search_texts(), dictionary
    )
    return matches_df.select("ico", "rule_pos", "term", "keyword", "first_at")


def rule_scores(
    spark: SparkSession,
    folder: str,
    country: str = DEFAULT_COUNTRY,
    target: Location = None,
) -> DataFrame:
    """Return hit counts per stored company and rule, ranking the rules that meet ``min_hits``."""
    dictionary = load_dictionary(spark, folder, country)
    scored_df = tagging.count_rule_hits(
        Stored(spark, folder, target).search_texts(), dictionary
    )
    columns = ("ico", "rule_pos", "keyword", "hits", "min_hits", "passed", "rule_rank")
    return tagging.explode_scores(scored_df).select(*columns)


def clean_keyword_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Remove blanks and duplicates from client-entered lists, and slugify keywords into labels."""
    return read_table(spark, folder, "client_profiles").select(
        "profile_id",
        clean_strings("targets").alias("targets"),
        clean_strings("keywords").alias("keywords"),
        slugify_labels("keywords").alias("labels"),
    )


def document_keywords(
    spark: SparkSession, folder: str, country: str = "en"
) -> DataFrame:
    """Tag documents with segments at the default, minimum and maximum label limits."""
    documents_df = ensure_min_parallelism(read_table(spark, folder, "documents"))
    search_text_df = tagging.build_search_text(documents_df, ["text"])
    scored_df = tagging.count_rule_hits(
        search_text_df, load_dictionary(spark, folder, country)
    )
    ranked_df = scored_df.withColumn(
        "ranked", tagging.rank_scores(tagging.filter_by_min_hits("scores"))
    )
    return ranked_df.select(
        "doc_id",
        tagging.top_labels(F.col("ranked")).alias("keywords"),
        tagging.top_labels(F.col("ranked"), limit=0).alias("keywords_min"),
        tagging.top_labels(F.col("ranked"), limit=500).alias("keywords_max"),
    )


def keyword_backfill(
    spark: SparkSession,
    folder: str,
    country: str = DEFAULT_COUNTRY,
    output: str | None = None,
) -> DataFrame:
    """Write both slot tables with a keywords column backfilled from their existing rows."""
    dictionary = load_dictionary(spark, folder, country)

    def backfill_slot(version: Version, table: str) -> None:
        slot_df = ensure_min_parallelism(read_table(spark, folder, table))
        version.replace(table, tagging.tag_slot(slot_df, dictionary))

    def backfill_all_slots(version: Version) -> None:
        run_concurrently(
            spark, *(partial(backfill_slot, version, t) for t in SLOT_TABLES.values())
        )

    committed_version = open_output_store(spark, output).update(backfill_all_slots)
    slots_df = union_all(
        committed_version.read(table).withColumn("slot", F.lit(slot))
        for slot, table in SLOT_TABLES.items()
    )
    return stored_companies(slots_df).select(
        "slot", "ico", "business_name", "keywords", "updated_at"
    )


def client_profile_keywords(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Tag each client profile using the dictionary for its language, and save the result."""
    all_dictionaries = Dictionary.of(extract_terms(read_dictionaries(spark, folder)))
    tagged_df = tag_clients(
        read_table(spark, folder, "client_profiles"), all_dictionaries
    )
    stored_df = open_output_store(spark, output).save("client_profiles", tagged_df)
    return stored_df.select("profile_id", "dictionary", "labels")
