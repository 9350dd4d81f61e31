"""Independent DuckDB SQL reference queries for the search plans."""

from lexmill.plans.inputs_sql import ARTICLES, terms_sql
from lexmill.plans.ranks_sql import FULL_RANKS

_SINGLE_TERM_CTES = f"""{ARTICLES},
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY term ORDER BY tf DESC, title)::INT AS pos
        FROM scores
    ),
    hits AS (
        SELECT term AS search_text, title, score, pos FROM ranked
        WHERE term IN (SELECT search_text FROM search_log)
    )"""

_FREE_TEXT_CTES = f"""{ARTICLES},
    texts AS (SELECT DISTINCT search_text, {terms_sql("search_text")} AS wanted FROM search_log),
    asked AS (
        SELECT search_text, unnest(list_distinct(wanted)) AS term, list_unique(wanted) AS n_terms
        FROM texts
    ),
    full_matches AS (
        SELECT search_text, title, sum(score) AS relevance FROM asked JOIN scores USING (term)
        GROUP BY search_text, title HAVING count(*) = max(n_terms)
    )"""

_POS_EXPR = "row_number() OVER (PARTITION BY search_text ORDER BY round(score, 6) DESC, title)::INT pos"

BEST_TITLES = PUBLISHED_BEST_TITLES = f"""WITH {_SINGLE_TERM_CTES}
    SELECT title, score, pos FROM ranked WHERE term = 'cloud' AND pos <= 100"""

RANKING_THROUGH_TEXT = f"SELECT title, score FROM ({BEST_TITLES})"

SEARCHED_TERM_SCORES = f"""WITH {ARTICLES}
    SELECT * FROM scores WHERE term IN (SELECT search_text FROM search_log)"""

BEST_TITLES_PER_TERM = f"WITH {_SINGLE_TERM_CTES} SELECT * FROM ranked WHERE pos <= 100"

BATCH_SEARCH = f"WITH {_SINGLE_TERM_CTES} SELECT * FROM hits WHERE pos <= 100"

SNIPPETS = f"""WITH {_SINGLE_TERM_CTES},
    firsts AS (
        SELECT search_text, hits.title, pos, record_id, place
        FROM hits JOIN places ON term = search_text AND places.title = hits.title WHERE pos <= 10
        QUALIFY row_number() OVER (PARTITION BY search_text, pos ORDER BY record_id, place) = 1
    )
    SELECT search_text, firsts.title, pos, record_id,
        array_to_string(terms[greatest(place - 5, 1):place + 5], ' ') AS snippet
    FROM firsts JOIN articles USING (record_id)"""

RELATED_TERMS = f"""WITH {_SINGLE_TERM_CTES},
    candidates AS (
        SELECT search_text, term, sum(tf) AS tf FROM hits JOIN postings USING (title)
        WHERE pos <= 10 AND term <> search_text GROUP BY ALL
    )
    SELECT search_text, term, tf * idf AS weight,
        row_number() OVER (PARTITION BY search_text ORDER BY round(weight, 6) DESC, term)::INT pos
    FROM candidates JOIN vocabulary USING (term) QUALIFY pos <= 5"""

ALL_TERMS_SEARCH = f"""WITH {_FREE_TEXT_CTES}
    SELECT search_text, title, relevance AS score,
        count(*) OVER (PARTITION BY search_text) AS n_matches, {_POS_EXPR}
    FROM full_matches QUALIFY pos <= 10"""

BM25_SEARCH = f"""WITH {_FREE_TEXT_CTES},
    lengths AS (
        SELECT title, sum(tf) / avg(sum(tf)) OVER () AS relative_length,
            count(*) OVER () AS n_titles
        FROM postings GROUP BY title
    ),
    scored AS (
        SELECT search_text, title, sum(
            ln(1 + (n_titles - df + 0.5) / (df + 0.5)) * 2.2 * tf
            / (tf + 1.2 * (0.25 + 0.75 * relative_length))
        ) AS score
        FROM asked JOIN scores USING (term) JOIN lengths USING (title) GROUP BY ALL
    )
    SELECT *, {_POS_EXPR} FROM scored QUALIFY pos <= 10"""

PHRASE_SEARCH = f"""WITH {_FREE_TEXT_CTES},
    slots AS (
        SELECT search_text, unnest(wanted) AS term, generate_subscripts(wanted, 1) AS slot,
            len(wanted) AS n_slots
        FROM texts WHERE len(wanted) >= 2
    ),
    found AS (
        SELECT search_text, title FROM slots JOIN full_matches USING (search_text)
        JOIN places USING (term, title)
        GROUP BY search_text, title, record_id, place - slot HAVING count(*) = max(n_slots)
    )
    SELECT search_text, title, count(*) AS occurrences,
        row_number() OVER (PARTITION BY search_text ORDER BY count(*) DESC, title)::INT AS pos
    FROM found GROUP BY search_text, title QUALIFY pos <= 10"""

IMPORTANCE_WEIGHTED_SEARCH = f"""WITH {_FREE_TEXT_CTES},
    title_ranks AS (
        SELECT title, max(rank) AS highest FROM ({FULL_RANKS}) JOIN page_titles USING (vertex)
        GROUP BY title
    )
    SELECT search_text, title, relevance, coalesce(highest, 0.15) AS rank,
        relevance * ln(1 + rank) AS score, {_POS_EXPR}
    FROM full_matches LEFT JOIN title_ranks USING (title) QUALIFY pos <= 10"""

# DuckDB's built-in edit distance counts bytes, so check for single-character edits explicitly.
SPELLING_SUGGESTIONS = f"""WITH {ARTICLES},
    missing AS (
        SELECT term, count(DISTINCT search_id) AS n_searches
        FROM (SELECT search_id, unnest({terms_sql("search_text")}) AS term FROM search_log)
        WHERE term NOT IN (SELECT term FROM vocabulary) GROUP BY term
    ),
    near AS MATERIALIZED (
        SELECT m.term, v.term AS suggestion, df FROM missing m, vocabulary v
        WHERE abs(length(m.term) - length(v.term)) <= 1 AND (
            length(m.term) <= 4 OR m.term[:2] = v.term[:2] OR m.term[-2:] = v.term[-2:]
        )
    ),
    one_edit AS (
        SELECT term, suggestion, df FROM (SELECT *, unnest(range(length(term) + 1)) AS i FROM near)
        WHERE left(term, i) = left(suggestion, i) AND (
            substr(term, i + 2) IN (substr(suggestion, i + 1), substr(suggestion, i + 2))
            OR substr(term, i + 1) = substr(suggestion, i + 2)
        )
    )
    SELECT term, n_searches, suggestion, df FROM missing LEFT JOIN one_edit USING (term)
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY df DESC, suggestion) = 1"""

RANKING_QUALITY = f"""WITH {ARTICLES},
    gains AS (
        SELECT term, title, avg(grade) AS gain FROM relevance_labels
        WHERE grade IS NOT NULL GROUP BY ALL
    ),
    placed AS (
        SELECT term, gain, row_number() OVER (PARTITION BY term ORDER BY gain DESC) AS ideal,
            row_number() OVER (PARTITION BY term ORDER BY coalesce(tf, 0) DESC, title) AS actual
        FROM gains LEFT JOIN postings USING (term, title)
    )
    SELECT term, count(*) AS n_judged, sum(gain / log2(actual + 1)) FILTER (actual <= 10) AS dcg,
        dcg / nullif(sum(gain / log2(ideal + 1)) FILTER (ideal <= 10), 0) AS ndcg
    FROM placed GROUP BY term"""
