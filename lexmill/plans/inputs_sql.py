"""Common table expressions shared by the plans' DuckDB SQL reference queries.

The queries favour the most direct implementation of each definition, including brute-force joins
that the Spark operators avoid.
"""


def words_sql(text: str) -> str:
    """Return SQL that tokenizes text into lowercased runs of ASCII letters."""
    return (
        f"list_transform(regexp_extract_all({text}, '[a-zA-Z]+'), lambda w: lower(w))"
    )


def lowercase_sql(text: str) -> str:
    """Return SQL for full Unicode lowercasing.

    DuckDB's built-in ``lower`` misses the special cases for dotted I and final sigma.
    """
    dotted = f"replace({text}, chr(304), 'i' || chr(775))"
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    return (
        rf"lower(regexp_replace({dotted}, '([{cased}])Σ($|[^{cased}])', '\1ς\2', 'g'))"
    )


def strip_sql(text: str) -> str:
    """Return SQL that trims leading and trailing spaces and control characters."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def plain_text_sql(body: str) -> str:
    """Return SQL that lowercases a body and replaces markup, punctuation and digits with spaces."""
    untagged = rf"replace(regexp_replace({body}, '<[^>]*>', ' ', 'g'), '\n', ' ')"
    return lowercase_sql(rf"regexp_replace({untagged}, '[\p{{P}}0-9]', ' ', 'g')")


def fields_sql(text: str) -> str:
    """Return SQL that splits text into non-empty fields on ASCII whitespace."""
    return rf"regexp_extract_all({text}, '[^\s\x0b]+')"


def terms_sql(body: str) -> str:
    """Return SQL that extracts search terms from a body."""
    return fields_sql(plain_text_sql(body))


def phrases_cte(lines_table: str) -> str:
    """Build the ``phrases`` CTE: each ``phrase`` and its order ``n``, with the line's metadata."""
    return f"""
    windows AS (
        SELECT * EXCLUDE (words), unnest(words) AS w1, unnest(words[2:]) AS w2,
            unnest(words[3:]) AS w3, unnest(words[4:]) AS w4, unnest(words[5:]) AS w5
        FROM (SELECT * EXCLUDE (line), {words_sql("line")} AS words FROM {lines_table})
    ),
    phrases AS (
        FROM (
            SELECT *, unnest([1, 2, 3, 4, 5]) AS n, unnest([
                w1, w1 || ' ' || w2, w1 || ' ' || w2 || ' ' || w3,
                w1 || ' ' || w2 || ' ' || w3 || ' ' || w4,
                w1 || ' ' || w2 || ' ' || w3 || ' ' || w4 || ' ' || w5
            ]) AS phrase
            FROM windows
        )
        WHERE phrase IS NOT NULL
    )"""


def model_ctes(counts_table: str, top_n: int = 5, by: str = "") -> str:
    """Build the CTEs ``cells`` (frequent continuations) and ``model`` (``top_n`` per context)."""
    return f"""
    kept AS (SELECT * FROM {counts_table} WHERE cnt > 2),
    cells AS (
        SELECT {by} context, word, cnt, context_cnt, cnt / context_cnt AS probability,
            row_number() OVER (PARTITION BY {by} context ORDER BY cnt DESC, word)::INT AS pos
        FROM (SELECT *, {CONTEXT_AND_WORD} FROM kept WHERE contains(phrase, ' '))
        JOIN (SELECT {by} phrase AS context, cnt AS context_cnt FROM kept) USING ({by} context)
    ),
    model AS (SELECT {by} context, word, probability, pos FROM cells WHERE pos <= {top_n})"""


CONTEXT_AND_WORD = "regexp_replace(phrase, ' [^ ]*$', '') AS context, regexp_extract(phrase, '[^ ]*$') AS word"

BOOK_COUNTS = f"""{phrases_cte("book_lines")},
    book_counts AS (SELECT phrase, n, count(*) AS cnt FROM phrases GROUP BY ALL)"""

IS_COUNT_LINE = r"regexp_matches(line, '^[^\t]+\t[0-9]{1,18}(\t|$)')"
IS_STAGED_LINE = (
    r"regexp_full_match(line, '[^\t]+\t[^\t_]+_[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')"
)
IS_ARTICLE_LINE = "len(string_split(line, chr(9))) >= 4"
IS_ARC_LINE = f"len({fields_sql('line')}) >= 2"

STORED_COUNTS = f"""
    run_counts AS (
        SELECT run_id, split_part(line, chr(9), 1) AS phrase,
            try_cast(split_part(line, chr(9), 2) AS BIGINT) AS cnt,
            len(string_split(phrase, ' '))::INT AS n
        FROM (SELECT DISTINCT * FROM count_lines) WHERE {IS_COUNT_LINE}
    ),
    stored_counts AS (SELECT phrase, n, sum(cnt)::BIGINT AS cnt FROM run_counts GROUP BY ALL)"""

CURRENT_MODEL = """
    latest AS (
        SELECT context, word, arg_max(probability, build_no) AS probability,
            max(build_no) AS build_no
        FROM model_cells GROUP BY ALL
    ),
    offered AS (
        SELECT context, word, probability,
            row_number() OVER (PARTITION BY context ORDER BY probability DESC, word)::INT AS pos
        FROM latest
    )"""

PROMPTS = f"""
    prompts AS (
        SELECT DISTINCT prompt_id, visitor_id, prompt, requested_at,
            {lowercase_sql(strip_sql("prompt"))} AS context,
            coalesce(length(prompt) >= 4, false) AS is_accepted
        FROM prompt_log
    )"""

ARTICLES = f"""
    articles AS (
        SELECT record_id, fetched_at, split_part(line, chr(9), 2) AS title,
            split_part(line, chr(9), 4) AS body, {terms_sql("body")} AS terms
        FROM article_lines WHERE {IS_ARTICLE_LINE}
    ),
    places AS (
        SELECT record_id, title, unnest(terms) AS term, generate_subscripts(terms, 1) AS place
        FROM articles
    ),
    postings AS (SELECT term, title, count(*) AS tf FROM places GROUP BY ALL),
    vocabulary AS (
        SELECT term, sum(tf)::BIGINT AS occurrences, count(*) AS df,
            ln((SELECT count(*) FROM articles) / count(*)) AS idf
        FROM postings GROUP BY term
    ),
    scores AS (
        SELECT term, title, tf, df, tf * idf AS score FROM postings JOIN vocabulary USING (term)
    )"""

_LINK_PATTERN = """'<link to="([^"]*)">([^<]*)</link>'"""

BODY_LINKS = f"""{ARTICLES},
    body_links AS (
        FROM (
            SELECT title, unnest(regexp_extract_all(body, {_LINK_PATTERN}, 1)) AS target,
                unnest(regexp_extract_all(body, {_LINK_PATTERN}, 2)) AS label
            FROM articles
        )
        WHERE target <> title
    )"""

GRAPH = f"""
    edges AS (
        SELECT {fields_sql("line")}[1] AS src, {fields_sql("line")}[2] AS dst, crawled_at
        FROM arc_lines WHERE {IS_ARC_LINE}
    ),
    arcs AS MATERIALIZED (SELECT DISTINCT src, dst FROM edges),
    ends AS (SELECT src AS vertex FROM arcs UNION SELECT dst FROM arcs),
    vertices AS MATERIALIZED (SELECT vertex FROM ends UNION SELECT vertex FROM page_titles),
    degrees AS (
        SELECT vertex, (SELECT count(*) FROM arcs WHERE src = vertex) AS out_degree,
            (SELECT count(*) FROM arcs WHERE dst = vertex) AS in_degree
        FROM vertices
    )"""
