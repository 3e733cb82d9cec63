"""Tagging, prospect matching and register linkage for clients (users who search for companies)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions.lists import array_or_empty, slugify_labels
from firmroll.functions.text import normalize_text, trim_white_space
from firmroll.operators import tagging
from firmroll.operators.dictionary import DEFAULT_COUNTRY, Dictionary
from firmroll.operators.edit_distance import find_fuzzy_matches
from firmroll.operators.itemsets import (
    init_subsets,
    extend_subsets,
    subset_extension_count,
)
from firmroll.operators.keyed import (
    first_per_key,
    filter_required_fields,
    top_n_per_key,
    union_all,
)
from firmroll.operators.skew import (
    repartition_for_fan_out,
    skew_join,
    ensure_min_parallelism,
)
from firmroll.sources.scratch import materialize

# A label subset with at most this many requests is joined to all companies that have it.
SMALL_REQUEST_COUNT = 2
# Target companies per block in the blocked join, used when it is cheaper than subset expansion.
BLOCK_COMPANIES = 1000

_REQUEST_KEY = ["town", "sought"]


def tag_clients(clients: DataFrame, dictionaries: Dictionary) -> DataFrame:
    """Add each client's ``dictionary`` code and ``labels`` (null if that dictionary is unusable).

    ``dictionaries`` contains the rules of all countries, so one pass covers every language.
    """
    country = F.coalesce(
        F.lower(trim_white_space("country_code")), F.lit(DEFAULT_COUNTRY)
    )
    fields = F.concat(
        F.array("company_name", "website", "city"),
        array_or_empty("targets"),
        array_or_empty("keywords"),
    )
    texts = tagging.build_search_text(clients.withColumn("dictionary", country), fields)
    country_scores = F.filter(
        "scores", lambda score: score["country_code"] == F.col("dictionary")
    )
    tagged = tagging.count_rule_hits(texts, dictionaries).select(
        *clients.columns,
        "dictionary",
        tagging.select_labels(country_scores).alias("labels"),
    )
    usable = dictionaries.terms.selectExpr(
        "country_code AS dictionary", "true AS is_usable"
    )
    return skew_join(tagged, usable.distinct(), ["dictionary"], "left").select(
        *clients.columns,
        "dictionary",
        F.when(F.col("is_usable"), F.col("labels")).alias("labels"),
    )


def find_top_prospects(
    clients: DataFrame, companies: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` matching companies in each client's town.

    Companies are ranked by most shared labels, then earliest shared label position, then ico.
    To avoid a quadratic join of all clients and companies in a town:

    - clients with the same town and labels are deduplicated into one request;
    - companies with the same town and labels are pruned to the first ``count``;
    - a company that shares exactly the labels S with a request can only be selected if it is among
      the top ``count`` companies that have S, so only those are candidates.
    """
    client_requests = clients.select(
        "profile_id",
        normalize_text("city").alias("town"),
        F.sort_array(slugify_labels("keywords")).alias("sought"),
    )
    client_requests = filter_required_fields(client_requests, "town")
    prospects = companies.select(
        "ico", "keywords", normalize_text("municipality").alias("town")
    )
    prospects = filter_required_fields(prospects, "town").filter(F.size("keywords") > 0)
    eligible = top_n_per_key(
        prospects, ["town", "keywords"], ["ico"], count, "_rank"
    ).drop("_rank")
    requests = materialize(client_requests.select(*_REQUEST_KEY).distinct())
    candidates = generate_prospect_candidates(
        requests, ensure_min_parallelism(materialize(eligible)), count
    )
    scored = candidates.select(
        *_REQUEST_KEY,
        "ico",
        F.size(F.array_intersect("keywords", "sought")).alias("n_shared"),
        _first_label_position("sought").alias("best_position"),
    )
    order = [F.desc("n_shared"), "best_position", "ico"]
    # Duplicate candidates share a dense rank, so each task can apply the limit before the shuffle.
    rank = F.dense_rank().over(Window.partitionBy(*_REQUEST_KEY).orderBy(*order))
    top_matches = (
        scored.withColumn("match_rank", rank)
        .filter(F.col("match_rank") <= count)
        .distinct()
    )
    matches = skew_join(client_requests, top_matches, _REQUEST_KEY)
    return matches.select(
        "profile_id", "ico", "match_rank", "n_shared", "best_position"
    )


def _first_label_position(labels_col: str) -> Column:
    """Return the 1-based position of a company's first keyword that is in ``labels_col``."""
    first_shared = F.get(F.array_intersect("keywords", labels_col), 0)
    return F.array_position("keywords", first_shared).cast("int")


def generate_prospect_candidates(
    requests: DataFrame, companies: DataFrame, count: int
) -> DataFrame:
    """Pair each request with candidates for its top ``count`` companies. May return duplicates.

    Label subsets present in both the requests and the companies of a town are extended one label at
    a time. A subset with few companies or few requests emits all its pairs and is not extended
    further; any other subset pairs its requests with its top companies. This bounds join fan-out.

    The number of subsets is exponential in the number of shared labels, so a town falls back to a
    blocked pairwise join once its expansion cost would reach its number of request-company pairs.
    This yields at most about twice as many candidates as the cheaper of the two strategies.
    """
    subset_key, candidate_dfs = ["town", "subset"], []
    request_subsets, company_subsets = init_subsets(requests, "sought"), init_subsets(
        companies, "keywords"
    )
    inputs = {"n_requests": requests, "n_companies": companies}
    towns = union_all(
        df.select("town", F.lit(1).alias(name)) for name, df in inputs.items()
    )
    within_budget = F.expr("cost < n_requests * n_companies")
    while True:
        towns = materialize(
            _with_expansion_cost(towns, request_subsets, company_subsets, count)
        )
        active_towns = towns.filter(within_budget)
        request_subsets, company_subsets = (
            skew_join(df, active_towns, ["town"], "left_semi")
            for df in (request_subsets, company_subsets)
        )
        request_subsets = materialize(extend_subsets(request_subsets))
        popularity = request_subsets.groupBy(*subset_key).agg(
            (F.count("*") > SMALL_REQUEST_COUNT).alias("popular")
        )
        company_subsets = materialize(
            skew_join(extend_subsets(company_subsets), popularity, subset_key)
        )
        order = [_first_label_position("subset"), "ico"]
        # Keep one extra row to detect subsets with more than `count` companies.
        ranked = top_n_per_key(
            company_subsets.filter("popular"), subset_key, order, count + 1, "_rank"
        )
        selected = union_all(
            [company_subsets.filter("NOT popular"), ranked.filter(f"_rank <= {count}")]
        )
        candidate_dfs.append(
            skew_join(
                request_subsets,
                selected.select(*subset_key, "ico", "keywords"),
                subset_key,
            )
        )
        hot_subsets = materialize(ranked.filter(f"_rank > {count}").select(*subset_key))
        if hot_subsets.isEmpty():
            candidate_dfs.append(
                _match_in_blocks(requests, companies, towns.filter(~within_budget))
            )
            return union_all(candidate_dfs).select(*_REQUEST_KEY, "ico", "keywords")
        request_subsets = skew_join(
            request_subsets, hot_subsets, subset_key, "left_semi"
        )
        company_subsets = skew_join(
            company_subsets.drop("popular"), hot_subsets, subset_key, "left_semi"
        )


def _with_expansion_cost(
    towns: DataFrame, request_subsets: DataFrame, company_subsets: DataFrame, count: int
) -> DataFrame:
    """Add the subset and candidate row counts of the next expansion to each town's ``cost``."""
    request_costs = request_subsets.select(
        "town", (count * subset_extension_count()).alias("cost")
    )
    company_costs = company_subsets.select(
        "town", subset_extension_count().alias("cost")
    )
    totals = (F.sum(name).alias(name) for name in ("n_requests", "n_companies", "cost"))
    return union_all([towns, request_costs, company_costs]).groupBy("town").agg(*totals)


def _match_in_blocks(
    requests: DataFrame, companies: DataFrame, towns: DataFrame
) -> DataFrame:
    """Within each of ``towns``, join requests to all companies that share a label with them."""
    blocks = towns.select(
        "town", F.ceil(F.col("n_companies") / BLOCK_COMPANIES).alias("n_blocks")
    )
    requests, companies = (
        skew_join(df, blocks, ["town"]) for df in (requests, companies)
    )
    salted_dfs = (
        requests.selectExpr(
            *_REQUEST_KEY, "explode(sequence(0, n_blocks - 1)) AS block"
        ),
        companies.selectExpr(
            "town", "ico", "keywords", "pmod(xxhash64(ico), n_blocks) AS block"
        ),
    )
    requests, companies = (
        repartition_for_fan_out(df, "town", "block") for df in salted_dfs
    )
    return requests.join(companies, ["town", "block"]).filter(
        F.arrays_overlap("sought", "keywords")
    )


def link_to_register(clients: DataFrame, companies: DataFrame) -> DataFrame:
    """Match each client to the closest company by normalized name, within edit distance 2.

    ``n_best`` counts the companies tied at that ``distance`` and ``ico`` is the lowest among them.
    """
    queries = clients.select(
        "profile_id", normalize_text("company_name").alias("query")
    )
    registered = companies.select(
        "ico", normalize_text("business_name").alias("target")
    )
    targets = (
        filter_required_fields(registered, "target")
        .groupBy("target")
        .agg(F.min("ico").alias("ico"), F.count("*").alias("n_companies"))
    )
    by_distance = (
        skew_join(
            find_fuzzy_matches(filter_required_fields(queries, "query"), targets),
            targets,
            ["target"],
        )
        .groupBy("query", "distance")
        .agg(F.min("ico").alias("ico"), F.sum("n_companies").alias("n_best"))
    )
    nearest = first_per_key(by_distance, ["query"], ["distance"])
    linked = skew_join(queries, nearest, ["query"], "left").fillna(0, ["n_best"])
    return linked.select("profile_id", "ico", "distance", "n_best")
