"""Independent DuckDB SQL reference queries for the link plans."""

from lexmill.plans.inputs_sql import ARTICLES, BODY_LINKS, GRAPH

EDGES_FROM_FILES = f"WITH {GRAPH} SELECT src, dst FROM edges"

DISTINCT_EDGES = f"WITH {GRAPH} SELECT * FROM arcs"

ADJACENCY_LISTS = f"""WITH {GRAPH}
    SELECT src, list(dst ORDER BY dst) AS dsts, count(*) AS out_degree FROM arcs GROUP BY src"""

ADJACENCY_PAGES = f"""WITH {GRAPH}
    SELECT src, (pos + 99) // 100 AS page_no, list(dst ORDER BY dst) AS dsts
    FROM (SELECT *, row_number() OVER (PARTITION BY src ORDER BY dst) AS pos FROM arcs)
    GROUP BY ALL"""

DANGLING_VERTICES = f"""WITH {GRAPH}
    SELECT vertex, title, in_degree FROM degrees LEFT JOIN page_titles USING (vertex)
    WHERE out_degree = 0"""

GRAPH_COUNTS = f"""WITH {GRAPH}
    SELECT (SELECT count(*) FROM edges) AS n_arc_rows, (SELECT count(*) FROM arcs) AS n_arcs,
        (SELECT count(*) FROM arcs WHERE src = dst) AS n_self_loops,
        count(*) AS n_vertices, count(*) FILTER (out_degree = 0) AS n_dangling
    FROM degrees"""

DEGREE_DISTRIBUTION = f"""WITH {GRAPH}
    SELECT 'in' AS direction, in_degree AS degree, count(*) AS n_vertices FROM degrees GROUP BY ALL
    UNION ALL SELECT 'out', out_degree, count(*) FROM degrees GROUP BY ALL"""

LINK_AUDIT = f"""WITH {GRAPH}, {ARTICLES}
    SELECT *, (SELECT count(*) FROM arcs WHERE dst = vertex AND src <> dst) AS in_degree
    FROM (
        SELECT vertex, 'unlisted' AS finding FROM ends ANTI JOIN page_titles USING (vertex)
        UNION ALL SELECT vertex, 'orphan' FROM page_titles
            ANTI JOIN arcs ON dst = vertex AND src <> dst
        UNION ALL SELECT vertex, 'no_article' FROM page_titles ANTI JOIN articles USING (title)
    )"""

CRAWL_COVERAGE = f"""WITH {GRAPH}, {BODY_LINKS},
    crawled AS (
        SELECT a.title AS from_title, b.title AS to_title
        FROM arcs JOIN page_titles a ON a.vertex = src JOIN page_titles b ON b.vertex = dst
    ),
    verdicts AS (
        SELECT DISTINCT title, target, CASE
            WHEN EXISTS (FROM crawled WHERE from_title = title AND to_title = target) THEN 'crawled'
            WHEN target IN (SELECT title FROM page_titles) THEN 'missed'
            ELSE 'broken' END AS verdict
        FROM body_links
    )
    SELECT title, count(*) AS n_targets, count(*) FILTER (verdict = 'crawled') AS n_crawled,
        count(*) FILTER (verdict = 'missed') AS n_missed,
        count(*) FILTER (verdict = 'broken') AS n_broken
    FROM verdicts GROUP BY title"""

COCITED_PAGES = f"""WITH {GRAPH}
    SELECT a.dst AS vertex, b.dst AS other_vertex, count(*) AS n_shared,
        row_number() OVER (PARTITION BY a.dst ORDER BY count(*) DESC, b.dst)::INT AS pos
    FROM arcs a JOIN arcs b ON a.src = b.src AND a.dst <> b.dst
    GROUP BY a.dst, b.dst HAVING n_shared >= 2 QUALIFY pos <= 5"""

CONNECTED_COMPONENTS = f"""WITH RECURSIVE {GRAPH},
    links AS MATERIALIZED (FROM arcs UNION SELECT dst, src FROM arcs),
    reach(origin, vertex) AS (
        SELECT vertex, vertex FROM vertices ANTI JOIN links ON src = vertex AND dst < src
        UNION SELECT origin, dst FROM reach JOIN links ON src = vertex WHERE origin < dst
    )
    SELECT *, count(*) OVER (PARTITION BY component) AS n_vertices
    FROM (SELECT vertex, min(origin) AS component FROM reach GROUP BY vertex)"""

STRONG_COMPONENTS = f"""WITH RECURSIVE {GRAPH},
    ahead(origin, vertex) AS (
        SELECT vertex, vertex FROM vertices
        UNION SELECT origin, dst FROM ahead JOIN arcs ON src = vertex WHERE origin < dst
    ),
    behind(origin, vertex) AS (
        SELECT vertex, vertex FROM vertices
        UNION SELECT origin, src FROM behind JOIN arcs ON dst = vertex WHERE origin < src
    ),
    members AS (
        SELECT vertex, min(origin) AS component FROM ahead JOIN behind USING (origin, vertex)
        GROUP BY vertex
    ),
    outlets AS (
        SELECT a.component, bool_and(a.component = b.component) AS keeps_all
        FROM arcs JOIN members a ON a.vertex = src JOIN members b ON b.vertex = dst GROUP BY ALL
    )
    SELECT vertex, component, count(*) OVER (PARTITION BY component) AS n_vertices,
        coalesce(keeps_all, false) AS is_closed
    FROM members LEFT JOIN outlets USING (component)"""

CLICK_DEPTHS = f"""WITH RECURSIVE {GRAPH},
    reached(vertex, depth, parent) USING KEY (vertex) AS (
        SELECT vertex, 0, NULL::VARCHAR FROM (FROM degrees ORDER BY in_degree DESC, vertex LIMIT 1)
        UNION ALL
        SELECT dst, min(depth) + 1, min(src) FROM reached JOIN arcs ON src = vertex
        WHERE dst NOT IN (SELECT vertex FROM recurring.reached) GROUP BY dst
    )
    SELECT * FROM vertices LEFT JOIN reached USING (vertex)"""
