"""Independent reference implementations of the term plans in DuckDB SQL."""

from lexmill.plans.inputs_sql import (
    ARTICLES,
    BODY_LINKS,
    fields_sql,
    plain_text_sql,
    strip_sql,
    terms_sql,
)

ARTICLES_FROM_FILES = f"WITH {ARTICLES} SELECT title, body FROM articles"

CLEAN_ARTICLE_TABLE = f"""WITH {ARTICLES}
    SELECT record_id, title, {strip_sql(plain_text_sql("body"))} AS text,
        len({fields_sql("text")})::INT AS n_terms
    FROM articles"""

PLAIN_TEXTS = f"SELECT record_id, text FROM ({CLEAN_ARTICLE_TABLE})"

CORPUS_SIZE = f"WITH {ARTICLES} SELECT count(*) AS n_docs FROM articles"

TERM_OCCURRENCES = f"WITH {ARTICLES} SELECT term, title FROM places"

TERM_FREQUENCY = f"WITH {ARTICLES} SELECT * FROM postings"

TERM_POSTINGS = f"{TERM_FREQUENCY} WHERE term = 'cloud'"

DOCUMENT_FREQUENCY = f"WITH {ARTICLES} SELECT term, df FROM vocabulary"

VOCABULARY = f"WITH {ARTICLES} SELECT * FROM vocabulary"

TFIDF_MATRIX = f"WITH {ARTICLES} SELECT * FROM scores"

INVERTED_INDEX = f"""WITH {ARTICLES}
    SELECT term, record_id, title, count(*)::INT AS occurrences,
        list(place::INT ORDER BY place) AS positions
    FROM places GROUP BY ALL"""

ANCHOR_TEXT_INDEX = f"""WITH {BODY_LINKS}
    SELECT target, term, count(*) AS occurrences, count(DISTINCT title) AS n_sources
    FROM (SELECT *, unnest({terms_sql("label")}) AS term FROM body_links)
    GROUP BY ALL"""

ARTICLE_KEYWORDS = f"""WITH {ARTICLES}
    SELECT title, term, score,
        row_number() OVER (PARTITION BY title ORDER BY round(score, 6) DESC, term)::INT AS pos
    FROM scores QUALIFY pos <= 10"""

RELATED_ARTICLES = f"""WITH {ARTICLES},
    vectors AS (
        SELECT title, term, score / sqrt(sum(score * score) OVER (PARTITION BY title)) AS weight
        FROM scores WHERE score > 0
    )
    SELECT a.title, b.title AS other_title, sum(a.weight * b.weight) AS similarity
    FROM vectors a JOIN vectors b ON a.term = b.term AND a.title < b.title
    GROUP BY ALL HAVING similarity >= 0.5"""
