"""Independent DuckDB SQL reference queries for the ranking plans, with ten iterations unrolled."""

from lexmill.plans.inputs_sql import GRAPH


def _iteration_ctes(name: str, initial_sql: str, step_template: str) -> str:
    """Build CTEs ``name_0`` to ``name_10``; the template's ``{before}`` is the previous CTE."""
    steps = [
        initial_sql,
        *(step_template.format(before=f"{name}_{i}") for i in range(10)),
    ]
    return ",\n".join(
        f"{name}_{i} AS MATERIALIZED ({sql})" for i, sql in enumerate(steps)
    )


def _links_cte(name: str, arcs_table: str) -> str:
    out_degree_expr = "count(*) OVER (PARTITION BY src) AS out_degree"
    return f"{name} AS MATERIALIZED (SELECT *, {out_degree_expr} FROM {arcs_table})"


def _full_step_sql(links_table: str) -> str:
    return f"""
        SELECT vertex, 0.15 + 0.85 * (coalesce(received, 0) + (
            SELECT coalesce(sum(rank), 0) FROM {{before}} ANTI JOIN {links_table} ON src = vertex
        ) / (SELECT count(*) FROM vertices)) AS rank
        FROM vertices LEFT JOIN (
            SELECT dst, sum(rank / out_degree) AS received
            FROM {links_table} JOIN {{before}} ON src = vertex GROUP BY dst
        ) ON dst = vertex"""


_LINK_CTES = f"{GRAPH}, {_links_cte('links', 'arcs')}"
_UNIFORM_RANKS_QUERY = "SELECT vertex, 1::DOUBLE AS rank FROM vertices"

_PLAIN_RANK_CTES = f"WITH {_LINK_CTES}, " + _iteration_ctes(
    "plain",
    "SELECT DISTINCT src AS vertex, 1::DOUBLE AS rank FROM arcs",
    """SELECT dst AS vertex, 0.15 + 0.85 * sum(rank / out_degree) AS rank
    FROM links JOIN {before} ON src = vertex GROUP BY dst""",
)

INITIAL_RANKS = f"{_PLAIN_RANK_CTES} SELECT * FROM plain_0"

RANKS_AFTER_ONE_STEP = f"{_PLAIN_RANK_CTES} SELECT * FROM plain_1"

PLAIN_RANKS = PUBLISHED_PLAIN_RANKS = f"{_PLAIN_RANK_CTES} SELECT * FROM plain_10"

RANK_CONTRIBUTIONS = f"""{_PLAIN_RANK_CTES}
    SELECT src, dst, rank / out_degree AS contribution FROM links JOIN plain_10 ON src = vertex"""

RANK_LEAK_REPORT = _PLAIN_RANK_CTES + " UNION ALL ".join(
    f"""
    SELECT {i} AS round_no, count(a.rank) AS n_vertices, coalesce(sum(a.rank), 0) AS total_rank,
        if({i} = 0, NULL, coalesce(sum(abs(coalesce(a.rank, 0) - coalesce(b.rank, 0))), 0))
            AS total_change
    FROM plain_{i} a FULL JOIN plain_{max(i - 1, 0)} b USING (vertex)"""
    for i in range(11)
)

FULL_RANKS = (
    PUBLISHED_FULL_RANKS
) = f"""
    WITH {_LINK_CTES}, {_iteration_ctes("ranks", _UNIFORM_RANKS_QUERY, _full_step_sql("links"))} SELECT * FROM ranks_10"""

TOP_VERTICES = f"""
    SELECT *, row_number() OVER (ORDER BY round(rank, 6) DESC, vertex)::INT AS pos
    FROM ({FULL_RANKS}) QUALIFY pos <= 100"""

IMPORTANT_PAGES = f"""
    SELECT vertex, title, rank, pos FROM ({TOP_VERTICES}) LEFT JOIN page_titles USING (vertex)"""

REFRESHED_RANKS = f"""WITH {_LINK_CTES},
    old_arcs AS (
        SELECT DISTINCT src, dst FROM edges
        WHERE crawled_at < (SELECT max(crawled_at) FROM arc_lines) - INTERVAL 168 HOURS
    ),
    {_links_cte("old_links", "old_arcs")},
    {_iteration_ctes("old", _UNIFORM_RANKS_QUERY, _full_step_sql("old_links"))},
    {_iteration_ctes("new", "FROM old_10", _full_step_sql("links"))}
    SELECT vertex, old_10.rank AS old_rank, new_10.rank FROM old_10 JOIN new_10 USING (vertex)"""

_TOPIC_STEP = """
    SELECT topic, vertex, sum(part) AS rank FROM (
        SELECT topic, dst AS vertex, 0.85 * rank / out_degree AS part
        FROM links JOIN {before} ON src = vertex
        UNION ALL
        SELECT topic, vertex, (0.15 + 0.85 * coalesce(stranded, 0)) * rank
        FROM jumps LEFT JOIN (
            SELECT topic, sum(rank) AS stranded FROM {before} ANTI JOIN arcs ON src = vertex
            GROUP BY topic
        ) USING (topic)
    ) GROUP BY ALL"""

TOPIC_RANKS = f"""WITH {_LINK_CTES},
    jumps AS (
        SELECT topic, vertex, 1 / count(*) OVER (PARTITION BY topic) AS rank
        FROM page_titles WHERE topic IS NOT NULL
    ),
    {_iteration_ctes("ranks", "FROM jumps", _TOPIC_STEP)}
    SELECT * FROM ranks_10 WHERE rank > 0"""

_HUB_STEP = """
    WITH cited AS (
        SELECT dst, sum(hub) / sum(sum(hub)) OVER () AS authority
        FROM arcs JOIN {before} ON src = vertex GROUP BY dst
    ),
    citing AS (
        SELECT src, sum(authority) / sum(sum(authority)) OVER () AS hub
        FROM arcs JOIN cited USING (dst) GROUP BY src
    )
    SELECT vertex, coalesce(hub, 0) AS hub, coalesce(authority, 0) AS authority
    FROM ends LEFT JOIN citing ON src = vertex LEFT JOIN cited ON dst = vertex"""

HUBS_AND_AUTHORITIES = f"""
    WITH {GRAPH}, {_iteration_ctes("scores", "SELECT vertex, 1::DOUBLE AS hub FROM ends", _HUB_STEP)}
    SELECT * FROM scores_10"""
