"""Record linkage and similarity matching for companies, organizations and clients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.functions.text import normalize_text, trigrams
from firmroll.operators import clients
from firmroll.operators.activities import get_current_activities, drop_boilerplate
from firmroll.operators.components import linked_groups
from firmroll.operators.dictionary import DEFAULT_COUNTRY
from firmroll.operators.itemsets import find_frequent_itemsets
from firmroll.operators.profiles import ACTIVITY_SEPARATOR
from firmroll.operators.segments import normalize_contacts
from firmroll.operators.set_similarity import find_similar_groups, find_similar_sets
from firmroll.operators.skew import ensure_min_parallelism
from firmroll.plans.common import Location, Stored, tag_current_companies
from firmroll.sources.scratch import materialize
from firmroll.sources.tables import read_table


def _load_organization_activities(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(
        get_current_activities(
            ensure_min_parallelism(read_table(spark, folder, "activity_entries"))
        )
    )


def client_company_matches(
    spark: SparkSession, folder: str, country: str = DEFAULT_COUNTRY, count: int = 10
) -> DataFrame:
    """Return the companies in each client's town that best match its target segments."""
    profiles = read_table(spark, folder, "client_profiles")
    return clients.find_top_prospects(
        profiles, tag_current_companies(spark, folder, country), count
    )


def client_register_links(
    spark: SparkSession, folder: str, target: Location = None
) -> DataFrame:
    """Fuzzy-match each client's manually entered company name to a stored company."""
    profiles = read_table(spark, folder, "client_profiles")
    return clients.link_to_register(profiles, Stored(spark, folder, target).companies())


def organization_lineages(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of organizations linked by a shared current or past identifier."""
    entries = read_table(spark, folder, "identifier_entries")
    identifiers = entries.selectExpr("organization_id AS node", "ipo AS token").dropna()
    return linked_groups(identifiers).selectExpr(
        "node AS organization_id",
        "first_node AS lineage_id",
        "n_nodes AS n_organizations",
        "n_tokens AS n_numbers",
    )


def contact_groups(
    spark: SparkSession, folder: str, target: Location = None
) -> DataFrame:
    """Group companies linked by a shared email or phone so each owner is contacted only once."""
    cache = normalize_contacts(Stored(spark, folder, target).cache())
    # Emails contain '@' and phone numbers contain only digits, so their tokens cannot collide.
    contacts = cache.selectExpr("ico AS node", "explode(array(email, phone)) AS token")
    return linked_groups(contacts).selectExpr(
        "node AS ico", "first_node AS group_ico", "n_nodes AS group_size"
    )


def lookalike_names(
    spark: SparkSession, folder: str, threshold: float = 0.8, target: Location = None
) -> DataFrame:
    """Find near-duplicate company names, which may be duplicate registrations or imitations."""
    stored = Stored(spark, folder, target)
    names = ensure_min_parallelism(stored.companies()).withColumn(
        "name", normalize_text("business_name")
    )
    trigram_sets = names.select(
        F.col("ico").alias("id"), trigrams(F.col("name")).alias("tokens")
    )
    return find_similar_sets(trigram_sets, threshold).selectExpr(
        "id_a AS ico_a", "id_b AS ico_b", "similarity"
    )


def similar_organizations(
    spark: SparkSession, folder: str, threshold: float = 0.75, min_activities: int = 4
) -> DataFrame:
    """Find likely peers or competitors by the similarity of their non-boilerplate activities."""
    distinctive_activities = drop_boilerplate(
        _load_organization_activities(spark, folder)
    )
    activity_tokens = distinctive_activities.selectExpr(
        "organization_id AS id", "activity AS token"
    )
    pairs = find_similar_groups(activity_tokens, threshold, min_activities)
    return pairs.withColumnsRenamed(
        {"id_a": "organization_a", "id_b": "organization_b"}
    )


def activity_bundles(
    spark: SparkSession,
    folder: str,
    min_organizations: int = 5,
    min_percent: int = 1,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of activities registered together, which inflate tag counts."""
    activities = _load_organization_activities(spark, folder)
    n_organizations = activities.select("organization_id").distinct().count()
    min_support_count = max(
        min_organizations, (n_organizations * min_percent + 99) // 100
    )
    return find_frequent_itemsets(
        activities, "organization_id", "activity", min_support_count, max_size
    ).select(
        F.array_join("subset", ACTIVITY_SEPARATOR).alias("bundle"),
        F.col("subset").alias("activities"),
        F.col("n_owners").alias("n_organizations"),
        (F.col("n_owners") / n_organizations).alias("support"),
    )
