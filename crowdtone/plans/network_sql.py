"""DuckDB SQL equivalents of the queries in `network`."""

from crowdtone.plans.inputs_sql import TOTAL_SUMS, MODEL_TOTALS, POSTS_WITH_ORGS, advice


def _connected_components(edges_sql: str) -> str:
    """Build SQL mapping each `node` of edges (`a`, `b`) to the minimum node in its component."""
    return f"""
        WITH RECURSIVE edges AS (SELECT unnest([a, b]) AS a, unnest([b, a]) AS b FROM ({edges_sql})),
        reach(node, other) AS (
            SELECT a, a FROM edges
            UNION SELECT b, other FROM reach JOIN edges ON node = a WHERE other < b)
        SELECT node, min(other) AS component FROM reach GROUP BY node"""


ENTITY_COMENTIONS = f"""
    WITH named AS (
        SELECT *, count(*) OVER (PARTITION BY entity) AS reach
        FROM (SELECT post_no, unnest(orgs) AS entity FROM ({POSTS_WITH_ORGS})))
    SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS posts, a.reach AS posts_a,
           b.reach AS posts_b, count(*) / (a.reach + b.reach - count(*)) AS jaccard
    FROM named a JOIN named b ON a.post_no = b.post_no AND a.entity < b.entity
    GROUP BY a.entity, b.entity, a.reach, b.reach HAVING count(*) >= 2"""

_THEME_EDGES = f"""
    SELECT entity_a AS a, entity_b AS b FROM ({ENTITY_COMENTIONS}) WHERE jaccard >= 0.05::DOUBLE"""

ENTITY_THEME_CLUSTERS = f"""
    WITH members AS (SELECT node AS entity, component AS theme FROM ({_connected_components(_THEME_EDGES)})),
    themes AS (
        SELECT theme, count(*) AS members, {TOTAL_SUMS}
        FROM members LEFT JOIN ({MODEL_TOTALS}) USING (entity) GROUP BY theme)
    SELECT entity, theme, themes.members, coalesce(mentions, 0) AS theme_mentions,
           {advice()} AS theme_advice
    FROM members JOIN themes USING (theme)"""

_ALIAS_EDGES = f"""
    WITH names AS (SELECT DISTINCT lower(entity) AS name FROM ({MODEL_TOTALS})),
    listed AS (SELECT name, company FROM names JOIN company_aliases ON name = company_alias),
    cut AS (
        SELECT name, name[:place - 1] AS head, name[place + 1:] AS tail
        FROM (SELECT name, unnest(range(length(name))) + 1 AS place FROM names
              WHERE length(name) >= 10))
    SELECT x.name AS a, y.name AS b FROM listed x JOIN listed y USING (company)
    UNION SELECT x.name, y.name FROM cut x JOIN cut y USING (head, tail)
    UNION SELECT cut.name, names.name FROM cut JOIN names ON head || tail = names.name
          WHERE length(names.name) >= 10
    UNION SELECT name, name FROM names"""

ENTITY_ALIAS_GROUPS = f"""
    SELECT entity,
           first_value(entity) OVER (PARTITION BY component ORDER BY mentions DESC, entity)
               AS canonical,
           count(*) OVER (PARTITION BY component) AS members,
           (sum(mentions) OVER (PARTITION BY component))::BIGINT AS group_mentions
    FROM ({MODEL_TOTALS}) JOIN ({_connected_components(_ALIAS_EDGES)}) ON lower(entity) = node"""

CANONICAL_ENTITY_ADVICE = f"""
    SELECT *, {advice()} AS advice
    FROM (SELECT canonical, count(*) AS spellings, {TOTAL_SUMS}
          FROM ({MODEL_TOTALS}) JOIN ({ENTITY_ALIAS_GROUPS}) USING (entity) GROUP BY canonical)"""
