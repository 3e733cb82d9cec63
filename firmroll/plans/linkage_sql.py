"""DuckDB reference queries for the linkage plans, including exact similarity search baselines."""

from firmroll.plans import common_sql as sql
from firmroll.plans.tagging_sql import CLEAN_KEYWORD_LISTS

CLIENT_COMPANY_MATCHES = f"""
WITH sought AS (
    SELECT profile_id, {sql.fold("city")} AS town, unnest(labels) AS label
    FROM client_profiles JOIN (SELECT profile_id, labels FROM ({CLEAN_KEYWORD_LISTS}))
        USING (profile_id)),
held AS (
    SELECT ico, {sql.fold("municipality")} AS town, unnest(labels) AS label,
        generate_subscripts(labels, 1) AS position
    FROM {sql.TAGGED_COMPANIES})
SELECT profile_id, ico,
    row_number() OVER (PARTITION BY profile_id ORDER BY count(*) DESC, min(position), ico)::INTEGER
        AS match_rank,
    count(*)::INTEGER AS n_shared, min(position)::INTEGER AS best_position
FROM sought JOIN held USING (town, label) WHERE town <> ''
GROUP BY profile_id, ico QUALIFY match_rank <= 10
"""

# DuckDB computes edit distance on bytes, so first map each non-ASCII code point to a unique byte.
# Normalized text has no uppercase letters, which leaves A-Z free for up to 26 such code points.
CLIENT_REGISTER_LINKS = f"""
WITH names AS (
    SELECT profile_id, NULL AS ico, {sql.fold("company_name")} AS name FROM client_profiles
    UNION ALL SELECT NULL, ico, {sql.fold("business_name")} FROM {sql.STORED_COMPANIES}),
wide AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS letters
    FROM (SELECT unnest(regexp_extract_all(name, '[^[:ascii:]]')) AS letter FROM names)),
narrow AS MATERIALIZED (
    SELECT profile_id, ico, translate(name, letters, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name
    FROM names, wide WHERE name <> ''),
nearest AS (
    SELECT client.profile_id, levenshtein(client.name, company.name)::INTEGER AS distance,
        min(company.ico) AS ico, count(*) AS n_best
    FROM narrow client JOIN narrow company
        ON length(company.name) BETWEEN length(client.name) - 2 AND length(client.name) + 2
    WHERE client.profile_id IS NOT NULL AND company.ico IS NOT NULL AND distance <= 2
    GROUP BY client.profile_id, distance
    QUALIFY distance = min(distance) OVER (PARTITION BY client.profile_id))
SELECT profile_id, ico, distance, coalesce(n_best, 0) AS n_best
FROM client_profiles LEFT JOIN nearest USING (profile_id)
"""


def _connected_components(node_tokens: str) -> str:
    """Build a subquery mapping each ``node`` to the minimum node in its connected component."""
    return f"""(
        WITH RECURSIVE members AS MATERIALIZED (SELECT DISTINCT * FROM {node_tokens}),
        links AS MATERIALIZED (
            SELECT node, min(node) OVER (PARTITION BY token) AS hub
            FROM members WHERE token IS NOT NULL),
        reached (node, origin) AS (
            SELECT node, node FROM members
            UNION
            SELECT target, origin FROM reached JOIN (
                SELECT node, hub AS target FROM links UNION SELECT hub, node FROM links
            ) USING (node) WHERE origin < target)
        SELECT node, min(origin) AS lowest FROM reached GROUP BY node)"""


_NUMBERS = """(
    SELECT organization_id AS node, ipo AS token FROM identifier_entries
    WHERE organization_id IS NOT NULL AND ipo IS NOT NULL)"""

ORGANIZATION_LINEAGES = f"""
SELECT DISTINCT node AS organization_id, lowest AS lineage_id,
    count(DISTINCT node) OVER (PARTITION BY lowest) AS n_organizations,
    count(DISTINCT token) OVER (PARTITION BY lowest) AS n_numbers
FROM {_NUMBERS} JOIN {_connected_components(_NUMBERS)} USING (node)
"""

_CONTACTS = (
    f"(SELECT ico AS node, unnest([email, phone]) AS token FROM {sql.CLEAN_CACHE})"
)

CONTACT_GROUPS = f"""
SELECT node AS ico, lowest AS group_ico, count(*) OVER (PARTITION BY lowest) AS group_size
FROM {_connected_components(_CONTACTS)}
"""

_ORGANIZATION_ACTIVITIES = f"(SELECT DISTINCT * FROM {sql.CURRENT_ACTIVITIES})"

ACTIVITY_BUNDLES = f"""
WITH RECURSIVE held AS MATERIALIZED {_ORGANIZATION_ACTIVITIES},
total AS (SELECT count(DISTINCT organization_id) AS n FROM held),
common AS MATERIALIZED (
    SELECT held.* FROM held, total
    QUALIFY 100 * count(*) OVER (PARTITION BY activity) >= greatest(500, n)),
sets (organization_id, activities) AS (
    SELECT organization_id, [activity] FROM common
    UNION ALL
    SELECT organization_id, list_append(activities, activity)
    FROM sets JOIN common USING (organization_id)
    WHERE activity > activities[-1] AND len(activities) < 4)
SELECT array_to_string(activities, '; ') AS bundle, activities, count(*) AS n_organizations,
    count(*) / n AS support
FROM sets, total WHERE len(activities) >= 2
GROUP BY activities, n HAVING 100 * count(*) >= greatest(500, n)
"""


def _similar_pairs(id_tokens: str, threshold: float, min_tokens: int) -> str:
    return f"""(
        WITH sized AS MATERIALIZED (
            SELECT *, count(*) OVER (PARTITION BY id) AS size FROM {id_tokens}
            QUALIFY size >= {min_tokens})
        SELECT a.id AS id_a, b.id AS id_b, count(*) AS n_shared,
            n_shared / (a.size + b.size - n_shared) AS similarity
        FROM sized a JOIN sized b ON a.token = b.token AND a.id < b.id
        GROUP BY a.id, b.id, a.size, b.size HAVING similarity >= {threshold}::DOUBLE)"""


_TRIGRAMS = f"""(
    SELECT DISTINCT ico AS id, substring(name, unnest(range(1, length(name) - 1)), 3) AS token
    FROM (SELECT ico, {sql.fold("business_name")} AS name FROM {sql.STORED_COMPANIES}))"""

ALL_LOOKALIKE_NAMES = f"""
SELECT id_a AS ico_a, id_b AS ico_b, similarity FROM {_similar_pairs(_TRIGRAMS, 0.8, 1)}
"""

_DISTINCTIVE_ACTIVITIES = f"""(
    SELECT organization_id AS id, activity AS token FROM {_ORGANIZATION_ACTIVITIES}
    QUALIFY 100 * count(*) OVER (PARTITION BY activity)
        <= greatest(1000, count(DISTINCT organization_id) OVER ()))"""

ALL_SIMILAR_ORGANIZATIONS = f"""
SELECT id_a AS organization_a, id_b AS organization_b, n_shared, similarity
FROM {_similar_pairs(_DISTINCTIVE_ACTIVITIES, 0.75, 4)}
"""
