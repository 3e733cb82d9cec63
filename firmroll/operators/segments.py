"""Business segment reports: size, geographic distribution, co-occurrence and contacts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions.companies import normalize_email, normalize_phone
from firmroll.functions.lists import distinct_non_empty
from firmroll.functions.text import normalize_text
from firmroll.operators.dictionary import Dictionary
from firmroll.operators.itemsets import generate_subsets_by_size
from firmroll.operators.keyed import filter_required_fields, top_n_per_key, union_all
from firmroll.operators.skew import skew_join
from firmroll.operators.tagging import build_search_text
from firmroll.sources.scratch import materialize


def _explode_labels(companies: DataFrame) -> DataFrame:
    """Explode each company into one row per ``label`` (``position`` from 1) and a null-label row.

    Grouping by label then yields both the per-label and total company counts in a single pass.
    """
    labels = F.array_prepend("keywords", F.lit(None).cast("string"))
    return companies.select("*", F.posexplode(labels).alias("position", "label"))


def normalize_contacts(cache: DataFrame) -> DataFrame:
    """Normalize the cache's manually entered emails and phones, setting invalid values to null."""
    return cache.withColumns(
        {"email": normalize_email("email"), "phone": normalize_phone("phone")}
    )


def sizes(cache: DataFrame) -> DataFrame:
    """Count total and contactable companies per label, grouping unlabelled companies under ''."""
    labels = F.posexplode_outer(distinct_non_empty("keywords")).alias(
        "position", "label"
    )
    has_email = F.col("has_email")
    has_phone = F.col("has_phone")
    return (
        normalize_contacts(cache)
        .selectExpr(
            "keywords",
            "email IS NOT NULL AS has_email",
            "phone IS NOT NULL AS has_phone",
        )
        .select(has_email, has_phone, labels)
        .groupBy(F.coalesce("label", F.lit("")).alias("label"))
        .agg(
            F.count("*").alias("n_companies"),
            F.count_if(F.col("position") == 0).alias("n_first"),
            F.count_if(has_email).alias("n_email"),
            F.count_if(has_phone).alias("n_phone"),
            F.count_if(has_email | has_phone).alias("n_reachable"),
        )
        .withColumn("share", F.col("n_companies") / cache.agg(F.count("*")).scalar())
    )


def compute_sizes_and_term_usage(
    companies: DataFrame, cache: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Compute segment size and term usage for each label of the companies or the dictionary.

    ``n_matched`` counts the companies that match any of the label's terms, ignoring thresholds.
    ``n_unused_terms`` counts the label's terms that match no company.
    """
    segment_sizes = sizes(cache.join(companies, "ico", "left_semi")).filter(
        "label != ''"
    )
    terms = dictionary.terms.selectExpr("keyword AS label", "term").distinct()
    search_texts = build_search_text(companies).select("ico", "search_text")
    term_matches = dictionary.find(search_texts, "search_text")
    term_matches = materialize(
        term_matches.select("ico", F.explode("found").alias("term"))
    )
    label_matches = (
        skew_join(term_matches, terms, ["term"]).select("label", "ico").distinct()
    )
    unused_terms = terms.join(
        term_matches.select("term").distinct(), "term", "left_anti"
    )
    metric_dfs = [
        segment_sizes,
        label_matches.selectExpr("label", "1L AS n_matched"),
        unused_terms.selectExpr("label", "1L AS n_unused_terms"),
    ]
    count_cols = [
        "n_companies",
        "n_first",
        "n_reachable",
        "n_matched",
        "n_unused_terms",
    ]
    totals = (
        union_all(metric_dfs)
        .groupBy("label")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    return totals.fillna(0, count_cols)


def compute_geographic_distribution(companies: DataFrame) -> DataFrame:
    """Count companies per label by municipality, by district and overall.

    ``concentration`` is the location quotient: the label's share of the area's companies divided
    by its overall share.
    """
    raw_counts = (
        _explode_labels(companies).groupBy("district", "municipality", "label").count()
    )
    normalized = raw_counts.withColumns(
        {name: normalize_text(name) for name in ("district", "municipality")}
    )
    area_cols = ("area_level", "district", "municipality")
    rollup_levels = F.expr(
        "stack(3, 'municipality', district, municipality, 'district', district, '', 'all', '', '')"
    )
    counts = (
        normalized.select(rollup_levels.alias(*area_cols), "label", "count")
        .groupBy(*area_cols, "label")
        .agg(F.sum("count").alias("n_companies"))
        .withColumn("n_area", F.max("n_companies").over(Window.partitionBy(*area_cols)))
        .filter("label IS NOT NULL")
    )
    counts = materialize(counts)
    share = F.col("n_companies") / F.col("n_area")
    overall_shares = counts.filter("area_level = 'all'").select(
        "label", share.alias("overall_share")
    )
    concentration = (share / F.col("overall_share")).alias("concentration")
    return counts.join(overall_shares, "label").select(*counts.columns, concentration)


def compute_cooccurrence(cache: DataFrame) -> DataFrame:
    """Compute the Jaccard index and lift for each pair of labels that co-occur on a company."""
    label_sets = cache.groupBy(
        F.sort_array(distinct_non_empty("keywords")).alias("labels")
    ).count()
    label_counts, pair_counts = (
        level.groupBy("subset").agg(F.sum("count").alias("n"))
        for level in generate_subsets_by_size(label_sets, "labels", 2)
    )
    pair_counts = pair_counts.selectExpr(
        "subset[0] AS label_a", "subset[1] AS label_b", "n AS n_both"
    )
    for side in "ab":
        totals = label_counts.selectExpr(
            f"subset[0] AS label_{side}", f"double(n) AS n_{side}"
        )
        pair_counts = pair_counts.join(totals, f"label_{side}")
    n_both = F.col("n_both")
    n_a = F.col("n_a")
    n_b = F.col("n_b")
    n_total = cache.agg(F.count("*").cast("double")).scalar()
    return pair_counts.select(
        "label_a",
        "label_b",
        "n_both",
        (n_both / (n_a + n_b - n_both)).alias("jaccard"),
        (n_both * n_total / (n_a * n_b)).alias("lift"),
    )


def top_labels_by_sector(companies: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most frequent labels for each official sector."""
    counts = (
        _explode_labels(filter_required_fields(companies, "sector"))
        .groupBy("sector", "label")
        .agg(
            F.count("*").alias("n_companies"),
            F.count_if(F.col("position") == 1).alias("n_first"),
        )
    )
    n_sector = F.max("n_companies").over(Window.partitionBy("sector"))
    shares = counts.withColumn("share", F.col("n_companies") / n_sector).filter(
        "label IS NOT NULL"
    )
    order = [F.desc("n_companies"), F.desc("n_first"), "label"]
    top_labels = top_n_per_key(shares, ["sector"], order, n, "label_rank")
    return top_labels.select(
        "sector", "label", "label_rank", "n_companies", "n_first", "share"
    )


def contact_lists(companies: DataFrame, cache: DataFrame) -> DataFrame:
    """Return one row per label and company, for companies with a valid email or phone."""
    contacts = normalize_contacts(cache).filter(
        "email IS NOT NULL OR phone IS NOT NULL"
    )
    company_contacts = companies.select("ico", "business_name", "address").join(
        contacts, "ico"
    )
    labels = F.posexplode(distinct_non_empty("keywords")).alias("position", "label")
    return company_contacts.select("*", labels).selectExpr(
        "label",
        "ico",
        "position + 1 AS label_rank",
        "business_name",
        "address",
        "email",
        "phone",
    )
