"""Independent DuckDB SQL reference queries for the model plans."""

from lexmill.plans.inputs_sql import (
    BOOK_COUNTS,
    CONTEXT_AND_WORD,
    CURRENT_MODEL,
    IS_STAGED_LINE,
    STORED_COUNTS,
    model_ctes,
    phrases_cte,
)

_BOOK_MODEL_CTES = f"WITH {BOOK_COUNTS}, {model_ctes('book_counts')}"
_COUNTS_MODEL_CTES = f"WITH {STORED_COUNTS}, {model_ctes('stored_counts')}"
_SHORT_COUNTS_MODEL_CTES = (
    f"WITH {STORED_COUNTS}, {model_ctes('(FROM stored_counts WHERE n <= 4)', 6)}"
)

_STAGED_CTE = f"""
    staged AS (
        SELECT build_no, split_part(line, chr(9), 1) AS context,
            split_part(split_part(line, chr(9), 2), '_', 1) AS word,
            try_cast(split_part(split_part(line, chr(9), 2), '_', 2) AS DOUBLE) AS probability
        FROM staged_lines WHERE {IS_STAGED_LINE}
    )"""

_HOLDOUT_CTES = f"""{phrases_cte("book_lines")},
    training AS (
        SELECT phrase, n, count(*) AS cnt FROM phrases WHERE line_no % 10 <> 0 GROUP BY ALL
    ),
    trials AS (SELECT *, {CONTEXT_AND_WORD} FROM phrases WHERE line_no % 10 = 0 AND n > 1)"""

NEXT_WORD_PROBABILITIES = f"{_BOOK_MODEL_CTES} SELECT * EXCLUDE (pos) FROM cells"

TOP_NEXT_WORDS = f"{_COUNTS_MODEL_CTES} SELECT * FROM cells WHERE pos <= 5"

BOOK_MODEL = STORED_BOOK_MODEL = f"{_BOOK_MODEL_CTES} SELECT * FROM model"

SHORT_BOOK_MODEL = f"""WITH {BOOK_COUNTS}, {model_ctes("(FROM book_counts WHERE n <= 4)", 6)}
    SELECT * FROM model"""

MODELS_PER_LANGUAGE = rf"""WITH
    lines AS (
        SELECT lang, unnest(regexp_split_to_array(text, '[\r\n]')) AS line
        FROM documents WHERE lang IS NOT NULL
    ),
    {phrases_cte("lines")},
    counts AS (SELECT lang, phrase, count(*) AS cnt FROM phrases GROUP BY ALL),
    {model_ctes("counts", by="lang,")}
    SELECT * FROM model"""

MODEL_FROM_COUNT_FILES = f"{_COUNTS_MODEL_CTES} SELECT * FROM model"

SHORT_MODEL_FROM_COUNT_FILES = f"{_SHORT_COUNTS_MODEL_CTES} SELECT * FROM model"

STAGED_AND_LOADED_MODEL = (
    f"{_SHORT_COUNTS_MODEL_CTES} SELECT * EXCLUDE (pos) FROM model"
)

MODEL_THROUGH_TEXT = f"{_COUNTS_MODEL_CTES} SELECT * EXCLUDE (pos) FROM model"

MODEL_THROUGH_STORE = (
    f"{_COUNTS_MODEL_CTES} SELECT * EXCLUDE (pos), 1::BIGINT AS build_no FROM model"
)

STAGED_CELLS = f"WITH {_STAGED_CTE} SELECT * FROM staged"

STAGED_CELLS_IN_NEW_STORE = f"""WITH {_STAGED_CTE}
    SELECT context, word, probability, build_no FROM staged
    QUALIFY row_number() OVER (
        PARTITION BY context, word ORDER BY build_no DESC, probability DESC
    ) = 1"""

STORE_AFTER_BULK_LOAD = f"""WITH {_STAGED_CTE}
    SELECT context, word, probability, build_no
    FROM (
        SELECT *, true AS is_staged FROM staged
        UNION ALL BY NAME SELECT *, false AS is_staged FROM model_cells
    )
    QUALIFY row_number() OVER (
        PARTITION BY context, word ORDER BY build_no DESC, is_staged DESC, probability DESC
    ) = 1"""

STORE_AFTER_UPSERT = f"""{_BOOK_MODEL_CTES}, {CURRENT_MODEL},
    build AS (SELECT *, (SELECT coalesce(max(build_no), 0) + 1 FROM latest) AS build_no FROM model)
    SELECT context, word, coalesce(build.probability, latest.probability) AS probability,
        coalesce(build.build_no, latest.build_no) AS build_no,
        latest.probability AS old_probability,
        CASE WHEN latest.build_no IS NULL THEN 'added' WHEN build.build_no IS NULL THEN 'kept'
            ELSE 'overwritten' END AS status
    FROM build FULL JOIN latest USING (context, word)"""

COMPACTED_STORE = """
    SELECT context, word, arg_max(probability, build_no) AS probability, max(build_no) AS build_no,
        count(DISTINCT build_no) AS n_builds
    FROM model_cells GROUP BY ALL"""

LATEST_MODEL = f"WITH {CURRENT_MODEL} SELECT * FROM latest"

MODEL_ROWS = f"""WITH {CURRENT_MODEL}
    SELECT context, map_from_entries(list((word, probability) ORDER BY word)) AS next_words,
        count(*)::INT AS n_words
    FROM latest GROUP BY context"""

HOLDOUT_ACCURACY = f"""WITH {_HOLDOUT_CTES}, {model_ctes("training")}
    SELECT context_length, count(trials.word) AS n_trials,
        count(*) FILTER (trials.context IN (SELECT context FROM model)) AS n_covered,
        count(pos) AS n_top5, count(*) FILTER (pos = 1) AS n_top1
    FROM (VALUES (1), (2), (3), (4)) lengths(context_length)
    LEFT JOIN trials ON n = context_length + 1
    LEFT JOIN model USING (context, word)
    GROUP BY context_length"""

BOOK_PERPLEXITY = f"""WITH {_HOLDOUT_CTES}
    SELECT book_id, count(*) AS n_pairs, count(*) FILTER (pair.cnt IS NULL) AS n_unseen,
        exp(-avg(ln(
            (coalesce(pair.cnt, 0) + 1)
            / (coalesce(single.cnt, 0) + (SELECT count(*) + 1 FROM training WHERE n = 1))
        ))) AS perplexity
    FROM trials
    LEFT JOIN training pair ON pair.phrase = trials.phrase
    LEFT JOIN training single ON single.phrase = trials.context
    WHERE trials.n = 2 GROUP BY book_id"""

KNESER_NEY_MODEL = f"""WITH {BOOK_COUNTS},
    triples AS (
        SELECT split_part(phrase, ' ', 1) AS u, split_part(phrase, ' ', 2) AS v,
            split_part(phrase, ' ', 3) AS w, cnt AS a
        FROM book_counts WHERE n = 3
    ),
    pairs AS (SELECT v, w, count(*) AS a FROM triples GROUP BY ALL),
    p1 AS (SELECT w, count(*) / (SELECT count(*) FROM pairs) AS p FROM pairs GROUP BY w),
    p2 AS (
        SELECT v, w, (a - 0.75 + 0.75 * count(*) OVER history * p) / sum(a) OVER history AS p
        FROM pairs JOIN p1 USING (w) WINDOW history AS (PARTITION BY v)
    )
    SELECT u || ' ' || v AS context, w AS word,
        (a - 0.75 + 0.75 * count(*) OVER history * p) / sum(a) OVER history AS probability,
        0.75::DOUBLE * count(*) OVER history / sum(a) OVER history AS backoff_weight
    FROM triples JOIN p2 USING (v, w) WINDOW history AS (PARTITION BY u, v)"""
