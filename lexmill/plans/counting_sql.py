"""Independent DuckDB SQL reference queries for the counting plans."""

from lexmill.plans.inputs_sql import (
    BOOK_COUNTS,
    CONTEXT_AND_WORD,
    IS_ARC_LINE,
    IS_ARTICLE_LINE,
    IS_COUNT_LINE,
    IS_STAGED_LINE,
    STORED_COUNTS,
    words_sql,
)

VALIDATED_INPUTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source, count(*) AS n_rows, count(*) FILTER ({is_valid}) AS n_valid,
        count(*) FILTER (coalesce(line, '') = '') AS n_empty,
        n_rows - n_valid - n_empty AS n_malformed
    FROM {table}"""
    for table, is_valid in [
        ("count_lines", IS_COUNT_LINE),
        ("staged_lines", IS_STAGED_LINE),
        ("article_lines", IS_ARTICLE_LINE),
        ("arc_lines", IS_ARC_LINE),
    ]
)

LINES_FROM_FILES = "SELECT coalesce(line, '') AS line FROM book_lines"

LINE_TOKENS = f"SELECT book_id, line_no, coalesce({words_sql('line')}, []) AS tokens FROM book_lines"

PHRASE_OCCURRENCES = f"WITH {BOOK_COUNTS} SELECT phrase, n FROM phrases"

PHRASE_COUNTS = PHRASE_COUNT_FILES = f"WITH {BOOK_COUNTS} SELECT * FROM book_counts"

COUNTS_FROM_FILES = f"WITH {STORED_COUNTS} SELECT * FROM run_counts"

COUNTS_AS_TEXT = (
    f"WITH {STORED_COUNTS} SELECT phrase || chr(9) || cnt AS line FROM stored_counts"
)

MERGED_COUNT_RUNS = f"""WITH {STORED_COUNTS}
    SELECT phrase, n, sum(cnt)::BIGINT AS cnt, count(DISTINCT run_id) AS n_runs
    FROM run_counts GROUP BY ALL"""

COUNTS_AFTER_DELIVERY = f"""WITH {STORED_COUNTS}, {BOOK_COUNTS}
    SELECT phrase, coalesce(s.cnt, 0) AS old_cnt, coalesce(b.cnt, 0) AS added_cnt,
        old_cnt + added_cnt AS cnt
    FROM stored_counts s FULL JOIN book_counts b USING (phrase) WHERE old_cnt + added_cnt > 2"""

FREQUENT_COUNTS = f"WITH {STORED_COUNTS} SELECT * FROM stored_counts WHERE cnt > 2"

SHORT_PHRASE_COUNTS = f"WITH {STORED_COUNTS} SELECT * FROM stored_counts WHERE n <= 4"

CONTINUATION_COUNTS = f"""WITH {STORED_COUNTS}
    SELECT {CONTEXT_AND_WORD}, cnt FROM stored_counts WHERE n > 1"""

WORD_FREQUENCY_RANKS = f"""WITH {BOOK_COUNTS}
    SELECT *, row_number() OVER ranked AS pos, sum(cnt) OVER ranked / sum(cnt) OVER () AS coverage
    FROM (
        SELECT phrase AS word, count(*) AS cnt, count(DISTINCT book_id) AS n_books
        FROM phrases WHERE n = 1 GROUP BY ALL
    )
    WINDOW ranked AS (ORDER BY cnt DESC, word)"""

THRESHOLD_SWEEP = f"""WITH {BOOK_COUNTS},
    grid AS (
        FROM (VALUES (0), (1), (2), (5), (10)) thresholds(threshold),
            (VALUES (2), (3), (4), (5)) orders(n)
    ),
    contexts AS (
        SELECT threshold, n, context, count(*) AS n_kept, sum(cnt) AS covered
        FROM grid JOIN (SELECT *, {CONTEXT_AND_WORD} FROM book_counts) USING (n)
        WHERE cnt > threshold GROUP BY ALL
    )
    SELECT threshold, n, coalesce(sum(n_kept), 0)::BIGINT AS n_phrases,
        count(context) AS n_contexts, sum(least(coalesce(n_kept, 0), 5))::BIGINT AS n_cells,
        coalesce(sum(covered), 0) / any_value(total) AS coverage
    FROM grid LEFT JOIN contexts USING (threshold, n)
    LEFT JOIN (SELECT n, sum(cnt) AS total FROM book_counts GROUP BY n) USING (n)
    GROUP BY threshold, n"""

COLLOCATIONS = f"""WITH {BOOK_COUNTS}
    SELECT a.phrase AS first_word, b.phrase AS second_word, pair.cnt,
        ln(pair.cnt * (SELECT sum(cnt) FROM book_counts WHERE n = 1) / a.cnt / b.cnt) AS pmi
    FROM book_counts pair
    JOIN book_counts a ON a.phrase = split_part(pair.phrase, ' ', 1)
    JOIN book_counts b ON b.phrase = split_part(pair.phrase, ' ', 2)
    WHERE pair.n = 2 AND pair.cnt > 2"""

BOOK_KEYWORDS = f"""WITH {BOOK_COUNTS},
    per_book AS (SELECT book_id, phrase, count(*) AS tf FROM phrases WHERE n <= 3 GROUP BY ALL),
    scored AS (
        SELECT *, tf * ln(
            (SELECT count(DISTINCT book_id) FROM book_lines) / count(*) OVER (PARTITION BY phrase)
        ) AS score
        FROM per_book
    )
    SELECT *,
        row_number() OVER (PARTITION BY book_id ORDER BY round(score, 6) DESC, phrase)::INT AS pos
    FROM scored WHERE tf > 2 QUALIFY pos <= 10"""
